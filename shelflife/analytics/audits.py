"""Data quality checks on the source feed and reconciliation between warehouse layers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    lit,
    median,
    sequence,
    struct,
    trim,
    when,
    zeroifnull,
)

from shelflife import feed
from shelflife.functions.clock import parse_iso_timestamp
from shelflife.functions.keys import is_distinct_from
from shelflife.operators import responses as answers
from shelflife.operators import scd2
from shelflife.operators.calendar import get_adjacent_dates
from shelflife.operators.conform import UNSIGNED_32
from shelflife.operators.dimension import VERSION_ORDER
from shelflife.schemas import PRODUCT


def count_ids_by_layer(ids_by_layer: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, null id and distinct id counts per layer. Each input must contain only its id column."""
    layer_counts = (
        ids.toDF("id")
        .groupBy("id")
        .count()
        .agg(
            lit(layer).alias("layer"),
            zeroifnull(F.sum("count")).alias("row_count"),
            zeroifnull(F.sum(when(col("id").isNull(), col("count")))).alias("null_ids"),
            count("id").alias("distinct_ids"),
        )
        for layer, ids in ids_by_layer.items()
    )
    return reduce(DataFrame.union, layer_counts)


def feed_profile(dumps: DataFrame) -> DataFrame:
    """Profile duplicates, conflicts, invalid values and late rows per calendar day. Missing dumps get zero counts."""
    quality_checks = {
        "blank_titles": coalesce(trim("title") == "", lit(True)),
        "bad_prices": coalesce(col("price") <= 0, lit(True)),
        "bad_ratings": ~col("rating_rate").between(0, 5)
        | ~col("rating_count").between(*UNSIGNED_32),
        "late_rows": feed.is_late(),
    }
    attributes = struct(*PRODUCT.attributes)
    has_id = col("id").isNotNull()
    per_id = dumps.groupBy("id", "dt").agg(
        count("*").alias("rows"),
        is_distinct_from(F.min(attributes), F.max(attributes)).alias("conflicts"),
        *(
            count_if(is_violation).alias(name)
            for name, is_violation in quality_checks.items()
        ),
    )
    per_day = per_id.groupBy("dt").agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(~has_id, col("rows"))).alias("null_ids"),
        count("id").alias("distinct_ids"),
        count_if(has_id & col("conflicts")).alias("conflicting_ids"),
        *(F.sum(name).alias(name) for name in quality_checks),
    )
    date_spine = dumps.agg(sequence(F.min("dt"), F.max("dt")).alias("days")).select(
        explode("days").alias("dt")
    )
    # Safe to broadcast: both sides have at most one row per calendar day.
    return date_spine.join(broadcast(per_day), "dt", "left").fillna(0)


def category_volumes(
    dumps: DataFrame, lookback_days: int = 7, least_share: float = 0.8
) -> DataFrame:
    """Count products per dump and category, flagging counts below ``least_share`` of the trailing median.

    Downstream, a truncated dump or one missing part of the catalogue looks like a mass delisting. Each category is
    reported for ``lookback_days`` after it was last seen, so a missing category shows up with a count of 0.
    """
    counts = (
        dumps.dropna(subset="id")
        .groupBy("category", "dt")
        .agg(count_distinct("id").alias("products"))
    )
    # Replicate each count to its own day and to every later day whose lookback window includes it.
    exploded = counts.withColumn(
        "days_on", explode(sequence(lit(0), lit(lookback_days)))
    )
    shifted = exploded.withColumn("dt", date_add("dt", "days_on")).join(
        get_adjacent_dates(dumps), "dt", "left_semi"
    )
    product_count = col("products")
    is_current_day = col("days_on") == 0
    volumes = shifted.groupBy("dt", "category").agg(
        zeroifnull(F.max(when(is_current_day, product_count))).alias("products"),
        median(when(~is_current_day, product_count)).alias("usual_products"),
    )
    return volumes.withColumn(
        "is_short", product_count < least_share * zeroifnull("usual_products")
    )


def compute_load_coverage(dumps: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Count each dump's successful ``loads`` and the ``unloaded_rows`` ingested after the latest one started."""
    successful_runs = job_runs.where(
        (col("job_name") == "stage") & (col("outcome") == "success")
    )
    loads = successful_runs.groupBy("dt").agg(
        count("*").alias("loads"), F.max("started_at").alias("last_load_at")
    )
    is_unloaded = coalesce(
        parse_iso_timestamp(col("ingested_at")) > col("last_load_at"), lit(True)
    )
    # Safe to broadcast: ``loads`` has one row per day.
    ingest_batches = (
        dumps.groupBy("dt", "ingested_at").count().join(broadcast(loads), "dt", "left")
    )
    return ingest_batches.groupBy(
        "dt", zeroifnull("loads").alias("loads"), "last_load_at"
    ).agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_unloaded, col("count")).otherwise(0)).alias("unloaded_rows"),
    )


def payload_fields(responses: DataFrame) -> DataFrame:
    """Count daily occurrences of each (field, JSON type) pair and report the date the pair first appeared."""
    objects = answers.explode_objects(
        answers.with_outcome(responses), col("elements"), keep=["dt"]
    )
    json_type = when(col("kind") == "integer", "number").otherwise(col("kind"))
    field_counts = (
        answers.count_leaves(objects, "object", by=["dt"])
        .groupBy(
            "dt",
            array_join("path", ".").alias("field_path"),
            json_type.alias("json_type"),
        )
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    return field_counts.withColumn(
        "first_dt", F.min("dt").over(Window.partitionBy("field_path", "json_type"))
    )


def reconcile(products: DataFrame, history: DataFrame) -> DataFrame:
    """Return products whose staged row and open history version differ, each with its most severe ``finding``."""

    def pack_attributes(df: DataFrame, name: str) -> DataFrame:
        values = struct(
            PRODUCT.tracked_values().alias("tracked"),
            struct(*PRODUCT.untracked).alias("untracked"),
        )
        return df.select(*PRODUCT.keys, values.alias(name))

    open_versions = scd2.open_versions(history).select(
        *PRODUCT.keys, *VERSION_ORDER, *PRODUCT.attributes
    )
    joined = pack_attributes(feed.filter_with_product_id(products), "staged").join(
        pack_attributes(scd2.latest_versions(open_versions, PRODUCT), "open"),
        list(PRODUCT.keys),
        "full",
    )
    finding = (
        when(col("open").isNull(), "no_open_version")
        .when(col("staged").isNull(), "not_staged")
        .when(
            is_distinct_from(col("staged.tracked"), col("open.tracked")),
            "tracked_differs",
        )
        .when(
            is_distinct_from(col("staged.untracked"), col("open.untracked")),
            "description_stale",
        )
    )
    return joined.select(
        *PRODUCT.keys,
        finding.alias("finding"),
        col("staged.tracked.price").alias("staged_price"),
        col("open.tracked.price").alias("history_price"),
    ).where(col("finding").isNotNull())
