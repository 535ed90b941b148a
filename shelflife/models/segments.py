"""Segment products by price, rating and review count using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    log,
    log1p,
    stddev_pop,
)

from shelflife.session import materialize

_FEATURES = ("log_price", "stars", "log_reviews")


def segment_products(
    products: DataFrame, segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return each valid product's ``segment`` and its ``squared_distance`` from that segment's centroid.

    Distances are computed on standardized features, so that no single feature dominates.
    """
    is_valid = (
        (col("price") > 0)
        & col("rating_rate").between(0, 5)
        & (col("rating_count") >= 0)
    )
    valid_products = products.dropna(subset="product_id").where(is_valid)
    valid_products = valid_products.select(
        "product_id", log("price"), "rating_rate", log1p("rating_count")
    )
    points = materialize(
        _standardize_features(valid_products.toDF("product_id", *_FEATURES))
    )
    if points.isEmpty():
        return points.select(
            "product_id", lit(0).alias("segment"), lit(0.0).alias("squared_distance")
        )

    vectors = points.withColumn("features", array_to_vector(array(*_FEATURES)))
    model = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
    ).fit(vectors)
    assignments = model.transform(vectors)
    centroids = assignments.groupBy("segment").agg(
        *(avg(name).alias(f"mean_{name}") for name in _FEATURES)
    )
    squared_distance = sum(
        (col(name) - col(f"mean_{name}")) ** 2 for name in _FEATURES
    ).alias("squared_distance")
    # ``centroids`` has one row per segment, so it is safe to broadcast.
    return assignments.join(broadcast(centroids), "segment").select(
        "product_id", "segment", squared_distance
    )


def _standardize_features(df: DataFrame) -> DataFrame:
    statistics = (
        array(avg(name), stddev_pop(name), F.max(name) - F.min(name))
        for name in _FEATURES
    )
    scaled = {
        name: (col(name) - mean) / stddev if value_range else lit(0.0)
        for name, (mean, stddev, value_range) in zip(
            _FEATURES, df.agg(*statistics).first()
        )
    }
    return df.withColumns(scaled)
