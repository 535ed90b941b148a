"""Queries that run each streaming job until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelflife import feed
from shelflife.functions.keys import partition_key
from shelflife.queries.loading import create_scratch_warehouse
from shelflife.serving import SERVING_SUMMARY, ParquetStore
from shelflife.sources.datasets import read_dataset, stream_dataset
from shelflife.streaming import alerts, categories, ingest, products
from shelflife.streaming.runner import await_all
from shelflife.warehouse import Warehouse


def stream_ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the products in every valid response exactly once and return them with their partition paths."""
    warehouse = Warehouse.scratch(spark)
    await_all(
        ingest.land_responses(
            stream_dataset(spark, data_dir, "api_responses"), warehouse
        )
    )
    ingested_df = feed.with_feed_column_names(ingest.landed_products(warehouse))
    return ingested_df.withColumn(
        "partition_key", partition_key("products", col("dt"))
    ).select(
        "response_id",
        "element_no",
        "partition_key",
        "id",
        "title",
        "price",
        "category",
        "rating_rate",
        "ingested_at",
    )


def stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the streamed feed and return its distinct observations."""
    warehouse = Warehouse.scratch(spark)
    await_all(
        products.deduplicate_feed(
            stream_dataset(spark, data_dir, "raw_products"), warehouse
        )
    )
    return products.read_deduplicated_feed(warehouse)


def stream_upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed feed into staging and return the staged rows that have a product id."""
    warehouse = create_scratch_warehouse(spark, data_dir, "stg_products")
    await_all(
        products.maintain_staging(
            stream_dataset(spark, data_dir, "raw_products"), warehouse
        )
    )
    return feed.filter_with_product_id(warehouse.staging.read())


def stream_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history from the streamed feed."""
    warehouse = Warehouse.scratch(spark)
    await_all(
        products.maintain_history(
            stream_dataset(spark, data_dir, "raw_products"), warehouse
        )
    )
    return warehouse.history.read().drop("scd_id", "stg_updated_at", "updated_at")


def stream_daily_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by category for each streamed dump."""
    warehouse = Warehouse.scratch(spark)
    await_all(
        categories.maintain_daily_prices(
            stream_dataset(spark, data_dir, "raw_products"), warehouse
        )
    )
    return warehouse.daily_prices.read()


def stream_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category summary from the latest streamed row for each product."""
    warehouse = Warehouse.scratch(spark)
    await_all(
        categories.maintain_summary(
            stream_dataset(spark, data_dir, "raw_products"), warehouse
        )
    )
    return ParquetStore(warehouse).read(SERVING_SUMMARY).drop("computed_at")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for streamed prices more than 20% below or 25% above the staged price."""
    warehouse = Warehouse.scratch(spark)
    staged_df = read_dataset(spark, data_dir, "stg_products")
    await_all(
        alerts.watch_prices(
            stream_dataset(spark, data_dir, "raw_products"),
            warehouse,
            products=staged_df,
        )
    )
    return alerts.read_price_alerts(warehouse)
