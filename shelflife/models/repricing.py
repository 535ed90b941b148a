"""Predict which products will be repriced soon, so that they can be fetched more often."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    lag,
    log,
    log1p,
    struct,
    when,
)

from shelflife.session import materialize

_HISTORY_FEATURES = ("days_seen", "repricings", "days_unchanged", "days_unseen")


def predict_repricing(dumps: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Return each product's ``probability`` of being repriced after a cutoff ``horizon_days`` before the last dump.

    Only products seen by the cutoff are scored. ``repriced`` is the actual outcome. To avoid label leakage, the model
    is trained on examples from one horizon earlier, whose labels were known by the cutoff.
    """
    prices = (
        dumps.dropna(subset=["id", "price"])
        .groupBy("id", "dt")
        .agg(F.max("price").alias("price"))
    )
    history = prices.select(
        "id",
        datediff(dumps.agg(F.max("dt")).scalar(), "dt").alias("age"),
        (
            col("price") != lag("price").over(Window.partitionBy("id").orderBy("dt"))
        ).alias("is_repricing"),
    )
    examples = materialize(
        history.groupBy("id").agg(
            _build_example_at_cutoff(2 * horizon_days, horizon_days).alias("earlier"),
            _build_example_at_cutoff(horizon_days, horizon_days).alias("now"),
        )
    )
    has_history = col("days_seen") > 0
    current = examples.select("id", "now.*").where(has_history)
    # The features are a few small counts, so grouping leaves few distinct training rows however many products exist.
    training = materialize(
        examples.select("earlier.*")
        .where(has_history)
        .groupBy(*_HISTORY_FEATURES, "repriced")
        .count()
    )

    if training.select("repriced").distinct().count() < 2:
        return current.select(
            "id",
            (1 - F.pow(1 - _smoothed_repricing_rate(), horizon_days)).alias(
                "probability"
            ),
            "repriced",
        )
    feature_cols = _feature_columns()
    labelled = training.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col("repriced").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4).fit(labelled)
    log_odds = sum(
        (
            float(weight) * value
            for weight, value in zip(model.coefficients, feature_cols)
        ),
        model.intercept,
    )
    return current.select(
        "id", (1 / (1 + exp(-log_odds))).alias("probability"), "repriced"
    )


def _build_example_at_cutoff(cutoff_age: int, horizon_days: int) -> Column:
    """Aggregate a product's features as of ``cutoff_age`` days before the last dump, with its ``repriced`` label."""
    age = col("age") - cutoff_age
    is_repricing = col("is_repricing")
    is_known = age >= 0
    return struct(
        count_if(is_known).alias("days_seen"),
        count_if(is_known & is_repricing).alias("repricings"),
        coalesce(F.min(when(is_known & is_repricing, age)), F.max(age)).alias(
            "days_unchanged"
        ),
        F.min(when(is_known, age)).alias("days_unseen"),
        (count_if(age.between(-horizon_days, -1) & is_repricing) > 0).alias("repriced"),
    )


def _smoothed_repricing_rate() -> Column:
    """Return repricings per observed day, smoothed toward a prior of 0.1 for products with little history."""
    return (col("repricings") + 0.5) / (col("days_seen") + 5)


def _feature_columns() -> list[Column]:
    """Return features for repricing rate, recency of the last change (discounts expire) and days since last seen."""
    recency = when(col("repricings") > 0, exp(-col("days_unchanged") / 3)).otherwise(
        0.0
    )
    return [
        _smoothed_repricing_rate(),
        log(_smoothed_repricing_rate()),
        recency,
        log1p("days_unseen"),
    ]
