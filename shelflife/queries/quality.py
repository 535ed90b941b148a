"""Data quality audits of the feed and the warehouse layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflife.analytics import audits, turnover
from shelflife.operators import scd2, versions
from shelflife.plans.smoke import fill_scratch_table
from shelflife.schemas import PRODUCT
from shelflife.sources.catalog import scan_table
from shelflife.sources.datasets import read_dataset
from shelflife.warehouse import Warehouse


def catalog_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the smoke test's catalog table with a literal row and each staged id and title, then read it back."""
    table_name = fill_scratch_table(
        Warehouse.scratch(spark), read_dataset(spark, data_dir, "stg_products")
    )
    return scan_table(spark, table_name)


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, null ids and distinct products in each layer."""
    history = read_dataset(spark, data_dir, "product_history")
    return audits.count_ids_by_layer(
        {
            "raw": read_dataset(spark, data_dir, "raw_products").select("id"),
            "staging": read_dataset(spark, data_dir, "stg_products").select(
                "product_id"
            ),
            "history": history.select("product_id"),
            "open_versions": scd2.open_versions(history).select("product_id"),
        }
    )


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed by day for missing dumps, duplicates, conflicts, invalid values and late-arriving rows."""
    return audits.feed_profile(read_dataset(spark, data_dir, "raw_products"))


def dump_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product counts per dump and category with the previous week's to detect truncated dumps."""
    return audits.category_volumes(read_dataset(spark, data_dir, "raw_products"))


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each dump that no logged load processed, to identify days that need reloading."""
    dumps = read_dataset(spark, data_dir, "raw_products")
    runs = read_dataset(spark, data_dir, "job_runs")
    return audits.compute_load_coverage(dumps, runs)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types that the API sent each day, and when each first appeared."""
    return audits.payload_fields(read_dataset(spark, data_dir, "api_responses"))


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that violate an SCD2 integrity rule."""
    return versions.defects(read_dataset(spark, data_dir, "product_history"), PRODUCT)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that differ between staging and the open history versions."""
    products = read_dataset(spark, data_dir, "stg_products")
    history = read_dataset(spark, data_dir, "product_history")
    return audits.reconcile(products, history)


def daily_catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the additions, removals, reappearances and price changes in each dump."""
    return turnover.daily_differences(read_dataset(spark, data_dir, "raw_products"))


def stale_products(
    spark: SparkSession, data_dir: str, min_days_unseen: int = 7
) -> DataFrame:
    """Return staged products that no longer appear in the feed but are still counted in the marts."""
    products = read_dataset(spark, data_dir, "stg_products")
    dumps = read_dataset(spark, data_dir, "raw_products")
    return turnover.stale_products(products, dumps, min_days_unseen)


def relisted_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids under which the same product has been listed."""
    return turnover.relisted_groups(read_dataset(spark, data_dir, "raw_products"))
