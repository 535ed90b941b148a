"""Helpers for a table's distinct dates, which have low cardinality regardless of table size."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    explode,
    get,
    posexplode,
    sort_array,
)

from shelflife.functions.clock import run_date


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build a filter on a date column that supports predicate pushdown."""
    return col(column).isin(*map(run_date, dates))


def create_dates_df(
    spark: SparkSession, dates: Iterable[date], column: str = "dt"
) -> DataFrame:
    """Create a DataFrame with one row for each date in ``dates``."""
    date_array = array(*map(run_date, dates)).cast("array<date>")
    return spark.range(1, numPartitions=1).select(explode(date_array).alias(column))


def collect_distinct_dates(df: DataFrame, column: str = "dt") -> list[date]:
    """Collect the distinct non-null dates in ``column`` in ascending order."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def get_adjacent_dates(df: DataFrame, column: str = "dt") -> DataFrame:
    """Return a broadcast lookup from each distinct date to the ``previous_day`` and ``next_day`` present in ``df``."""
    calendar = df.agg(sort_array(collect_set(column)).alias("days"))
    indexed_dates = calendar.select("days", posexplode("days").alias("index", column))
    previous_day = get("days", col("index") - 1)
    next_day = get("days", col("index") + 1)
    return broadcast(
        indexed_dates.select(
            column, previous_day.alias("previous_day"), next_day.alias("next_day")
        )
    )
