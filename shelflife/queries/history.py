"""Queries that build, correct and read the SCD Type 2 product history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest

from shelflife import feed
from shelflife.analytics.product_prices import join_edits_to_versions
from shelflife.operators import scd2, timeline, versions
from shelflife.operators.calendar import get_adjacent_dates, collect_distinct_dates
from shelflife.plans import marts, rebuild, replay
from shelflife.plans.corrections import apply_price_edits
from shelflife.plans.late import splice_history
from shelflife.queries.loading import create_scratch_warehouse
from shelflife.schemas import PRODUCT
from shelflife.sources.datasets import read_dataset
from shelflife.warehouse import Warehouse

_VERSION_COLUMNS = (*PRODUCT.attributes, "valid_from", "valid_to")


def scd2_initial_load(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Return the history after the initial snapshot, with one open version per staged product."""
    warehouse = create_scratch_warehouse(spark, data_dir, "stg_products")
    marts.snapshot(warehouse, as_of)
    return warehouse.history.read()


def scd2_detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged product as new, changed or unchanged relative to the history."""
    history = read_dataset(spark, data_dir, "product_history")
    products = read_dataset(spark, data_dir, "stg_products")
    return scd2.detect_changes(history, products, PRODUCT).select(
        "product_id", "change_type", "open_scd_id"
    )


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a snapshot at the first midnight after the latest stored update and return the history."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "stg_products", "product_history"
    )
    timestamps = warehouse.history.read().select(
        greatest("stg_updated_at", "valid_from").alias("stg_updated_at")
    )
    timestamps = timestamps.union(warehouse.staging.read().select("stg_updated_at"))
    marts.snapshot(
        warehouse,
        timestamps.agg(date_add(F.max("stg_updated_at").cast("date"), 1)).first()[0],
    )
    return warehouse.history.read()


def correct_prices_and_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Apply the price edits between two snapshots taken a day apart and return the price history."""
    warehouse = create_scratch_warehouse(spark, data_dir, "stg_products")
    marts.snapshot(warehouse, as_of)
    apply_price_edits(warehouse, read_dataset(spark, data_dir, "price_edits"))
    marts.snapshot(warehouse, as_of + timedelta(days=1))
    return warehouse.history.read().select(
        "product_id", "price", "valid_from", "valid_to"
    )


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open versions in the history, which make up the current catalogue."""
    history = read_dataset(spark, data_dir, "product_history")
    return scd2.open_versions(history).select(
        "scd_id", "product_id", *PRODUCT.attributes, "valid_from"
    )


def key_history(spark: SparkSession, data_dir: str, product_id: int = 1) -> DataFrame:
    """Return one product's price history, oldest version first."""
    columns = ("scd_id", "price", "valid_from", "valid_to")
    history = read_dataset(spark, data_dir, "product_history").select(
        "product_id", *columns
    )
    product_versions = versions.get_versions_for_key(
        history, PRODUCT, {"product_id": product_id}
    )
    return product_versions.select("product_id", "version_no", *columns)


def catalog_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2025, 11, 28, 12)
) -> DataFrame:
    """Return a point-in-time view of the catalogue as of ``moment``."""
    history = read_dataset(spark, data_dir, "product_history")
    return scd2.as_of(
        history.select("product_id", "scd_id", *_VERSION_COLUMNS), PRODUCT, moment
    )


def catalog_changes_between(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 11, 1),
    end: datetime = datetime(2025, 12, 1),
) -> DataFrame:
    """Return the net changes to the catalogue between ``start`` and ``end``."""
    return versions.net_changes(
        read_dataset(spark, data_dir, "product_history"), PRODUCT, start, end
    )


def edits_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price edit to the price in effect when it was requested."""
    edits = read_dataset(spark, data_dir, "price_edits")
    history = read_dataset(spark, data_dir, "product_history")
    return join_edits_to_versions(edits, history)


def history_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history as a change log with one row per changed field."""
    return versions.change_log(
        read_dataset(spark, data_dir, "product_history"), PRODUCT
    )


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after repairing gaps, overlaps, extra open versions and redundant versions."""
    warehouse = Warehouse.scratch(spark)
    rebuild.repair_history(warehouse, read_dataset(spark, data_dir, "product_history"))
    return warehouse.history.read()


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from the full feed in a single pass."""
    warehouse = Warehouse.scratch(spark)
    rebuild.backfill_history(warehouse, read_dataset(spark, data_dir, "raw_products"))
    return warehouse.history.read().select("scd_id", "product_id", *_VERSION_COLUMNS)


def splice_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving rows into a history of on-time rows and return each version with its ``revision`` status."""
    warehouse = Warehouse.scratch(spark)
    dumps = read_dataset(spark, data_dir, "raw_products")
    rebuild.backfill_history(warehouse, dumps.where(~feed.is_late()))
    initial_history = warehouse.history.read()
    late_rows = dumps.where(feed.is_late())
    if late_days := collect_distinct_dates(late_rows):
        splice_history(warehouse, late_rows, archive=dumps, days=late_days)
    revised_history = versions.with_revision_status(
        initial_history, warehouse.history.read(), PRODUCT
    )
    date_casts = {name: col(name).cast("date") for name in ("valid_from", "valid_to")}
    return revised_history.select(
        "product_id", *_VERSION_COLUMNS, "revision"
    ).withColumns(date_casts)


def history_with_delistings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history that closes a version when a product is missing from a dump and opens one when it reappears."""
    dumps = read_dataset(spark, data_dir, "raw_products")
    return timeline.versions_with_absences(
        feed.get_product_timelines(dumps), get_adjacent_dates(dumps), PRODUCT
    )


def replay_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history by replaying the logged load and snapshot runs."""
    dumps = read_dataset(spark, data_dir, "raw_products")
    runs = read_dataset(spark, data_dir, "job_runs")
    return replay.replay_history(Warehouse.scratch(spark), dumps, runs).read()
