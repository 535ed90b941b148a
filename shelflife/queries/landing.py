"""Queries that ingest API responses into the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    zeroifnull,
)

from shelflife import feed, schemas
from shelflife.functions.keys import quoted
from shelflife.operators import responses as answers
from shelflife.operators.calendar import collect_distinct_dates, is_in_dates
from shelflife.operators.flatten import flatten
from shelflife.plans import ingest
from shelflife.plans.ingest_inferred import ingest_inferred
from shelflife.session import materialize
from shelflife.sources.datasets import read_dataset
from shelflife.warehouse import Warehouse

_COLUMN_PROFILE_SCHEMA = (
    "dt date, column_name string, data_type string, day_rows long, filled_rows long"
)


def ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest valid response for each page and day, and return the ingested products."""
    raw = Warehouse.scratch(spark).raw
    responses = read_dataset(spark, data_dir, "api_responses")
    ingest.ingest(responses, raw.root, collect_distinct_dates(responses))
    products = feed.with_feed_column_names(raw.products.read_as(feed.RAW_FEED_SCHEMA))
    return products.select(
        "dt", "id", *schemas.PRODUCT.attributes, "image", "ingested_at"
    )


def ingest_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all API fields with an inferred schema and return each day's stored columns, types and non-null counts."""
    raw = Warehouse.scratch(spark).raw
    responses = read_dataset(spark, data_dir, "api_responses")
    days = collect_distinct_dates(responses)
    if not days:
        return spark.createDataFrame([], _COLUMN_PROFILE_SCHEMA)
    ingest_inferred(responses, raw.root, days)
    return raw.products.read_days(days, conform=_profile_columns)


def _profile_columns(landed: DataFrame) -> DataFrame:
    column_stats = (
        struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("day_rows"),
            count(quoted(field.name)).alias("filled_rows"),
        )
        for field in landed.drop("dt").schema
    )
    return (
        landed.groupBy("dt")
        .agg(array(*column_stats).alias("columns"))
        .select("dt", inline("columns"))
    )


def reland_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest on-time rows, reingest days with late-arriving rows, and compare daily row counts before and after."""
    raw = Warehouse.scratch(spark).raw
    dumps = read_dataset(spark, data_dir, "raw_products")
    ingest.import_dumps(dumps.where(~feed.is_late()), raw.root)
    initial_counts = materialize(
        raw.products.read_as(feed.RAW_FEED_SCHEMA)
        .groupBy("dt")
        .agg(count("*").alias("first_rows"))
    )
    reingested_partitions = ingest.reingest_late_days(dumps, raw.root).locations
    final_counts = (
        raw.products.read_as(feed.RAW_FEED_SCHEMA)
        .groupBy("dt")
        .agg(
            count("*").alias("stored_rows"), count_distinct("id").alias("distinct_ids")
        )
    )
    return final_counts.join(initial_counts, "dt", "left").select(
        "dt",
        zeroifnull("first_rows").alias("first_rows"),
        is_in_dates("dt", reingested_partitions).alias("relanded"),
        "stored_rows",
        "distinct_ids",
    )


def parse_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid response, including refetches, into one typed row per product."""
    classified_responses = answers.with_outcome(
        read_dataset(spark, data_dir, "api_responses")
    )
    records = answers.explode_records(
        classified_responses, answers.records(schemas.PAYLOAD), keep=["response_id"]
    )
    return flatten(records, separator="_")


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the parsed payload's nested structs into columns such as ``shipping_box_width_cm``."""
    return flatten(read_dataset(spark, data_dir, "api_products"), separator="_")
