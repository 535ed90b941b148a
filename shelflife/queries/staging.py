"""Queries that load raw rows into the staging table of current products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StructType

from shelflife import feed
from shelflife.operators.calendar import collect_distinct_dates, is_in_dates
from shelflife.operators.dedup import deduplicate_by_key, deduplicate_with_counts
from shelflife.operators.merge import upsert
from shelflife.operators.projection import lookup, count_cast_failures
from shelflife.plans.corrections import update_products
from shelflife.plans.staging import stage, stage_rows
from shelflife.queries.loading import create_scratch_warehouse
from shelflife.schemas import FEED, PRODUCT
from shelflife.session import materialize
from shelflife.sources.datasets import read_dataset
from shelflife.warehouse import Warehouse


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every day of the feed into staging and return the staging table."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "raw_products", "stg_products"
    )
    stage(warehouse, warehouse.raw.days())
    return warehouse.staging.read()


def stage_drifted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a staging table from dumps with schema drift, where some store numeric columns as strings."""
    warehouse = Warehouse.scratch(spark)
    numeric_df = read_dataset(spark, data_dir, "raw_products")
    text_df = read_dataset(spark, data_dir, "raw_products_text")
    stage_rows(
        warehouse,
        feed.cast_to_staging_types(numeric_df).union(
            feed.cast_to_staging_types(text_df)
        ),
    )
    return warehouse.staging.read()


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the string-typed dumps to the staging types and count the failed casts in each row."""
    typed_df = feed.cast_to_staging_types(
        read_dataset(spark, data_dir, "raw_products_text"),
        count_failures_as="failed_casts",
    )
    return typed_df.select("dt", "product_id", *PRODUCT.attributes, "failed_casts")


def failed_cast_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the string values that fail a numeric cast, per day and column, for reporting to the feed's owner."""
    numeric_schema = StructType(
        [field for field in FEED if isinstance(field.dataType, NumericType)]
    )
    return count_cast_failures(
        read_dataset(spark, data_dir, "raw_products_text"), numeric_schema, by=["dt"]
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by day and id, counting the copies and distinct variants of each key."""
    dumps = read_dataset(spark, data_dir, "raw_products")
    deduplicated_df = deduplicate_with_counts(dumps, ["id", "dt"], PRODUCT.attributes)
    return deduplicated_df.select("dt", "id", *PRODUCT.attributes, "copies", "variants")


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next pending day (the feed's first) into staging and return each row with its merge action."""
    dumps = read_dataset(spark, data_dir, "raw_products")
    first_day_df = feed.cast_to_staging_types(
        dumps.where(is_in_dates("dt", collect_distinct_dates(dumps)[:1]))
    )
    batch = materialize(
        feed.to_staging_rows(
            deduplicate_by_key(first_day_df, PRODUCT.keys, PRODUCT.attributes)
        )
    )
    merged_df = upsert(
        read_dataset(spark, data_dir, "stg_products"),
        batch,
        PRODUCT.keys,
        action_column="merge_action",
    )
    return (
        Warehouse.scratch(spark).materialize("stg", "merged_products", merged_df).read()
    )


def update_where(
    spark: SparkSession, data_dir: str, product_id: int = 1, price: float = 1.23
) -> DataFrame:
    """Apply a manual price update to one product and return the staging table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "stg_products")
    update_products(warehouse, col("product_id") == product_id, {"price": price})
    return warehouse.staging.read()


def key_lookup(spark: SparkSession, data_dir: str, product_id: int = 1) -> DataFrame:
    """Look up one product's current price."""
    return lookup(
        read_dataset(spark, data_dir, "stg_products"),
        {"product_id": product_id},
        ["product_id", "price"],
    )
