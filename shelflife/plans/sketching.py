"""Persist daily id sketches to estimate distinct products over any date range without rescanning the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelflife.analytics.sketches import build_daily_id_sketches
from shelflife.operators.calendar import collect_distinct_dates, is_in_dates
from shelflife.warehouse import Warehouse


def store_id_sketches(warehouse: Warehouse, dumps_df: DataFrame) -> int:
    """Write or overwrite the id sketches for the days in ``dumps_df`` and return the table's row count."""
    table = warehouse.id_sketches
    sketches_df = build_daily_id_sketches(dumps_df)
    if table.is_written:
        sketches_df = (
            table.read()
            .where(~is_in_dates("dt", collect_distinct_dates(dumps_df)))
            .unionByName(sketches_df)
        )
    return table.replace(sketches_df)
