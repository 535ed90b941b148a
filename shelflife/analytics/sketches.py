"""Approximate aggregates using mergeable sketches. Each task shuffles a few KB per group, regardless of input size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
)

from shelflife.session import materialize

# 2**14 buckets or entries give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
# The count error for a frequent id is less than 4 / _MAX_TRACKED_IDS of the day's row count.
_MAX_TRACKED_IDS = 2000


def build_daily_id_sketches(dumps: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of ids per day and category."""
    return (
        dumps.dropna(subset="id")
        .groupBy("dt", "category")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("id", _HLL_LG_CONFIG_K).alias("ids"),
        )
    )


def distinct_products_by_week(sketches: DataFrame) -> DataFrame:
    """Merge :func:`build_daily_id_sketches` output by category and week, with category totals under a null week."""
    weekly = sketches.withColumn("week_start", trunc("dt", "week"))
    return weekly.groupingSets(
        [["category", "week_start"], ["category"]], "category", "week_start"
    ).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("ids")).alias("distinct_products"),
    )


def price_quantiles(dumps: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 prices per day and category, counting each product once."""
    prices = (
        dumps.dropna(subset=["id", "price"])
        .groupBy("id", "dt", "category")
        .agg(F.max("price").alias("price"))
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    summaries = prices.groupBy("dt", "category").agg(
        count("*").alias("price_count"),
        percentile_approx(
            "price", list(percentiles.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(percentiles)
    }
    return summaries.withColumns(quantile_cols).drop("quantiles")


def frequent_ids(dumps: DataFrame, share: float = 0.015) -> DataFrame:
    """Return the heavy hitters: ids whose estimated fraction of a day's rows is at least ``share``."""
    top_k = call_function(
        "approx_top_k", "id", lit(int(1 / share) + 1), lit(_MAX_TRACKED_IDS)
    )
    per_day = (
        dumps.dropna(subset="id")
        .groupBy("dt")
        .agg(count("*").alias("day_rows"), top_k.alias("top"))
    )
    candidates = per_day.select(
        "dt", inline("top").alias("id", "estimated_rows"), "day_rows"
    )
    return candidates.where(col("estimated_rows") >= share * col("day_rows"))


def catalog_overlap(dumps: DataFrame) -> DataFrame:
    """Estimate the product intersection and union sizes for each pair of dumps, using one theta sketch per day."""
    id_sketch = theta_sketch_agg("id", _HLL_LG_CONFIG_K).alias("ids")
    sketches = materialize(dumps.dropna(subset="id").groupBy("dt").agg(id_sketch))
    # Build the pairs from dates only, so the collected list holds just one date per day. Join the sketches afterwards.
    dates = sketches.agg(collect_list("dt").alias("days")).select(
        "days", explode("days").alias("first_dt")
    )
    later_date = explode(F.filter("days", lambda day: day > col("first_dt")))
    pairs = (
        dates.select("first_dt", later_date.alias("second_dt"))
        .repartition(dumps.sparkSession.sparkContext.defaultParallelism)
        .join(sketches.toDF("first_dt", "first"), "first_dt")
        .join(sketches.toDF("second_dt", "second"), "second_dt")
    )
    union_size = theta_sketch_estimate(theta_union("first", "second", _HLL_LG_CONFIG_K))
    overlap = least(
        theta_sketch_estimate(theta_intersection("first", "second")), union_size
    )
    return pairs.select(
        "first_dt",
        "second_dt",
        overlap.alias("shared_products"),
        union_size.alias("either_products"),
    )
