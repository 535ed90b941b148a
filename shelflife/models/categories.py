"""Predict a product's category from its title and description using complement naive Bayes.

Most words in a listing are boilerplate, and small categories have too few products to average out that noise. The
complement variant (Rennie et al., 2003) is robust to this because it estimates each category from all products outside
it: the rarer a term is outside a category relative to its overall frequency, the higher its weight for that category.

The model is a table of weights applied with a join, so the number of terms and categories is unbounded. No weights are
pruned. One likely category is scored first as a lower bound, followed only by the categories that could reach that
score, so boilerplate terms do not fan a product out to all categories unless they could change the prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    log,
    struct,
    when,
)

from shelflife.models import features
from shelflife.operators.skew import lookup_join, salt_hot_keys
from shelflife.session import materialize

# Additive smoothing: the pseudo-count of products outside any given category that contain each term.
_SMOOTHING = 3


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product's ``split``, stored ``category`` and ``predicted_category``, fitted on the ``train`` rows.

    Ties go to the category that sorts first. Products with no informative terms get the most frequent category.
    """
    featurized = products.dropna(subset="product_id").select(
        "product_id",
        features.split(col("category") != "").alias("split"),
        "category",
        features.extract_distinct_words("title", "description").alias("terms"),
    )
    featurized = materialize(featurized)
    training = featurized.where(col("split") == "train")
    most_frequent = (
        training.groupBy("category")
        .count()
        .agg(F.min(struct(-col("count"), "category"))["category"])
    )

    weights, unseen_weights = _fit_term_weights(training)
    terms = materialize(_get_known_terms(featurized, weights))
    scores = _score_candidates(
        _find_candidate_categories(terms, weights, unseen_weights),
        terms,
        weights,
        unseen_weights,
    )
    best = scores.groupBy("product_id").agg(
        F.min(struct(-col("score"), "category"))["category"].alias("best")
    )
    predicted = coalesce("best", lit(most_frequent.first()[0]).cast("string")).alias(
        "predicted_category"
    )
    return featurized.join(best, "product_id", "left").select(
        "product_id", "split", "category", predicted
    )


def _fit_term_weights(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``weight`` of each observed (``term``, ``category``) pair and each category's ``unseen`` term weight.

    Both are integers scaled by 1e6, so that summation order cannot affect ties. ``unseen`` is never positive.
    """
    counts = materialize(
        training.withColumn("term", explode("terms"))
        .groupBy("term", "category")
        .count()
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    complement_share = 1 - F.sum("count") / (total + _SMOOTHING)
    unseen_weights = materialize(
        counts.groupBy("category").agg(
            (log(complement_share) * 1e6).cast("long").alias("unseen")
        )
    )
    term_totals = materialize(
        counts.groupBy("term").agg(F.sum("count").alias("of_term"))
    )
    joined = lookup_join(
        lookup_join(counts, term_totals, ["term"]), unseen_weights, ["category"]
    )
    term_complement_share = 1 - col("count") / (col("of_term") + _SMOOTHING)
    weight = col("unseen") - (log(term_complement_share) * 1e6).cast("long")
    return (
        materialize(joined.select("term", "category", weight.alias("weight"))),
        unseen_weights,
    )


def _get_known_terms(featurized: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each product's terms that occur in the training data.

    ``most`` is the term's maximum contribution to a score, and ``favourite`` is its highest-weighted category.
    """
    max_weights = weights.groupBy("term").agg(
        greatest(F.max("weight"), lit(0)).alias("most"),
        F.min(struct(-col("weight"), "category"))["category"].alias("favourite"),
    )
    return lookup_join(
        featurized.select("product_id", explode("terms").alias("term")),
        materialize(max_weights),
        ["term"],
    )


def _find_candidate_categories(
    terms: DataFrame, weights: DataFrame, unseen_weights: DataFrame
) -> DataFrame:
    """Return every ``category`` that could score highest for each product with at least one informative term."""
    likely_category = F.min(struct(-col("most"), "favourite"))["favourite"].alias(
        "category"
    )
    initial_candidates = (
        terms.where(col("most") > 0).groupBy("product_id").agg(likely_category)
    )
    lower_bounds = materialize(
        _score_candidates(initial_candidates, terms, weights, unseen_weights).select(
            "product_id", col("score").alias("bar")
        )
    )

    # Low-weight terms whose combined contribution is below the lower bound cannot produce a candidate on their own.
    product_window = Window.partitionBy("product_id")
    is_weak = F.sum("most").over(product_window.orderBy("most", "term")) < col("bar")
    ranked = terms.join(lower_bounds, "product_id").withColumn("is_weak", is_weak)
    required_score = col("bar") - F.sum(
        when(col("is_weak"), col("most")).otherwise(0)
    ).over(product_window)
    essential_terms = (
        ranked.withColumn("needed", required_score)
        .where(~col("is_weak"))
        .select("product_id", "term", "needed")
    )
    essential_terms, salted_weights, join_keys = salt_hot_keys(
        materialize(essential_terms), weights, ["term"]
    )
    partial_scores = (
        essential_terms.join(salted_weights, join_keys)
        .groupBy("product_id", "category", "needed")
        .agg(F.sum("weight").alias("sum"))
    )
    candidates = partial_scores.where(col("sum") >= col("needed")).select(
        "product_id", "category"
    )

    # A category with none of a product's terms cannot outscore the one with the smallest unseen-term penalty.
    min_penalty_category = lit(
        unseen_weights.agg(
            F.min(struct(-col("unseen"), "category"))["category"]
        ).first()[0]
    ).cast("string")
    return candidates.union(
        lower_bounds.where(col("bar") <= 0).select("product_id", min_penalty_category)
    ).distinct()


def _score_candidates(
    candidates: DataFrame,
    terms: DataFrame,
    weights: DataFrame,
    unseen_weights: DataFrame,
) -> DataFrame:
    """Compute the ``score`` of each (``product_id``, ``category``) pair from all of the product's known terms."""
    candidate_terms = lookup_join(
        materialize(candidates), unseen_weights, ["category"]
    ).join(terms.select("product_id", "term"), "product_id")
    weighted = lookup_join(candidate_terms, weights, ["term", "category"], "left")
    return weighted.groupBy("product_id", "category").agg(
        F.sum(coalesce("weight", "unseen")).alias("score")
    )
