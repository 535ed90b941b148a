"""Predict a product's price from its category, text and ratings.

The log price is modelled as the category mean plus a ridge regression of the residual on hashed word and rating
features. Category means are computed with an aggregation and a join, which scales to any number of categories.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    rint,
    trim,
    zeroifnull,
)

from shelflife.models import features
from shelflife.operators.skew import lookup_join
from shelflife.session import materialize

_NUM_HASH_FEATURES = 2**18
# Prior strengths: the pseudo-counts of average-priced products added to each category and each word.
_CATEGORY_PRIOR = 0.5
_WORD_PRIOR = 20
_ITERATIONS = 25


def predict_prices(products: DataFrame) -> DataFrame:
    """Return each product's ``split``, stored ``price`` and ``predicted_price``, fitted on the ``train`` rows.

    Predictions are clipped to the range of the training prices.
    """
    # Bucket ratings into two extra terms: the rating in half stars and the rounded log of the review count.
    rating_terms = array(
        concat_ws("=", lit("half stars"), rint(col("rating_rate") * 2)),
        concat_ws(
            "=", lit("log reviews"), rint(log1p(greatest("rating_count", lit(0))))
        ),
    )
    featurized = products.dropna(subset="product_id").select(
        "product_id",
        features.split(col("price") > 0).alias("split"),
        "price",
        concat_ws("", lower(trim("category"))).alias("category"),
        concat(
            features.extract_distinct_words("title", "description"), rating_terms
        ).alias("terms"),
    )
    featurized = materialize(featurized)
    is_training = col("split") == "train"
    log_price = log("price")
    training = featurized.where(is_training)
    min_price, max_price, mean_log_price, train_count = training.agg(
        F.min("price"), F.max("price"), avg(log_price), count("*")
    ).first()
    if min_price == max_price:
        return featurized.select(
            "product_id",
            "split",
            "price",
            lit(min_price).cast("double").alias("predicted_price"),
        )

    premium = F.sum(log_price - mean_log_price) / (count("*") + _CATEGORY_PRIOR)
    premiums = materialize(training.groupBy("category").agg(premium.alias("premium")))
    baseline = mean_log_price + zeroifnull("premium")
    residuals = lookup_join(featurized, premiums, ["category"], "left").withColumn(
        "label", log_price - baseline
    )
    inputs = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    ).transform(residuals)
    ridge = LinearRegression(
        solver="l-bfgs",
        maxIter=_ITERATIONS,
        regParam=_WORD_PRIOR / train_count,
        standardization=False,
    )
    predicted = least(
        greatest(exp(baseline + col("prediction")), lit(min_price)), lit(max_price)
    )
    scored = ridge.fit(inputs.where(is_training)).transform(inputs)
    return scored.select(
        "product_id", "split", "price", predicted.alias("predicted_price")
    )
