"""Reconstruct the marts from a job run log without rerunning the jobs.

A day's loads, snapshots and aggregations may have run in any order: runs get skipped, retried and repeated, and older
days are loaded after newer ones. However, a snapshot or aggregation only ever reads the latest load of each product
before that run. The log is therefore reduced to a small table mapping each load to the first run that read it, so a
single pass over the feed is enough, regardless of the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, to_date

from shelflife import feed
from shelflife.analytics.category_prices import aggregate_prices_over_intervals
from shelflife.functions.keys import is_distinct_from
from shelflife.operators.ordered import OrderedGroups
from shelflife.operators.timeline import versions_of
from shelflife.schemas import DAILY_PRICES, PRODUCT
from shelflife.sources.tables import Table
from shelflife.warehouse import Warehouse


def build_replayed_history(dumps_df: DataFrame, job_runs_df: DataFrame) -> DataFrame:
    """Return one row per version, with the ``run_id`` of the snapshot that opened it."""
    states_df, snapshot_runs_df = _get_staging_states_for_job(
        "snapshot", dumps_df, job_runs_df
    )
    observations_df = states_df.join(
        snapshot_runs_df.withColumnRenamed("started_at", "valid_from"), "reader_no"
    )
    versions_df = versions_of(observations_df, PRODUCT, order=["load_no"])
    return versions_df.select(
        "product_id", "run_id", *PRODUCT.attributes, "valid_from", "valid_to"
    )


def build_replayed_daily_prices(
    dumps_df: DataFrame, job_runs_df: DataFrame
) -> DataFrame:
    """Return the daily prices after all logged merges, using each run's start date as ``agg_date``."""
    states_df, aggregate_runs_df = _get_staging_states_for_job(
        "aggregate", dumps_df, job_runs_df
    )
    next_reader_no = lead("reader_no").over(
        Window.partitionBy(*PRODUCT.keys).orderBy("load_no")
    )
    intervals_df = states_df.withColumns(
        {"first": col("reader_no"), "end": next_reader_no}
    )
    prices_per_run_df = aggregate_prices_over_intervals(
        intervals_df, horizon=aggregate_runs_df.agg(count("*")).scalar()
    )
    run_dates_df = aggregate_runs_df.select(
        col("reader_no").alias("step"), to_date("started_at").alias("agg_date")
    )

    # A later run on the same date overwrites matching rows, but a null category never matches the merge key.
    is_latest_run = col("step") == F.max("step").over(
        Window.partitionBy("category", "agg_date")
    )
    merged_df = prices_per_run_df.join(run_dates_df, "step").withColumn(
        "survives", col("category").isNull() | is_latest_run
    )
    return merged_df.where("survives").select(*DAILY_PRICES.names)


def replay_history(
    warehouse: Warehouse, dumps_df: DataFrame, job_runs_df: DataFrame
) -> Table:
    """Materialize :func:`build_replayed_history` in the ``replay`` layer for comparison with the live table."""
    return warehouse.materialize(
        "replay", "product_history", build_replayed_history(dumps_df, job_runs_df)
    )


def replay_daily_prices(
    warehouse: Warehouse, dumps_df: DataFrame, job_runs_df: DataFrame
) -> Table:
    """Materialize :func:`build_replayed_daily_prices` in the ``replay`` layer."""
    return warehouse.materialize(
        "replay", "daily_prices", build_replayed_daily_prices(dumps_df, job_runs_df)
    )


def _get_staging_states_for_job(
    job_name: str, dumps_df: DataFrame, job_runs_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the staged rows read by any run of ``job_name``, and those runs, numbered from 0 in ``reader_no``.

    Each staged row includes its load's position in the log and the ``reader_no`` of the first run that read it.
    """
    is_reader = (col("job_name") == job_name).cast("long")
    runs_df = (
        OrderedGroups.of(
            job_runs_df.where(col("outcome") == "success"), [], ["started_at", "run_id"]
        )
        .with_row_number("load_no")
        .with_running_sum("reader_no", is_reader)
        .rows.withColumn("reader_no", col("reader_no") - is_reader)
    )
    reader_runs_df = runs_df.where(col("job_name") == job_name).select(
        "reader_no", "run_id", "started_at"
    )
    loads_df = (
        runs_df.where(col("job_name") == "stage")
        .groupBy("dt", "reader_no")
        .agg(F.max("load_no").alias("load_no"))
    )

    staged_df = feed.get_product_timelines(dumps_df).join(loads_df, "dt")
    next_reader_no = lead("reader_no").over(
        Window.partitionBy(*PRODUCT.keys).orderBy("load_no")
    )
    return (
        staged_df.withColumn("seen", is_distinct_from(next_reader_no, col("reader_no")))
        .where("seen")
        .drop("seen"),
        reader_runs_df,
    )
