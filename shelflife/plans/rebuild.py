"""Jobs that overwrite the entire history table: a backfill from the feed and a repair of existing versions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelflife import feed
from shelflife.operators import scd2, timeline, versions
from shelflife.schemas import PRODUCT
from shelflife.session import temporary_scratch
from shelflife.warehouse import Warehouse


def build_history_from_dumps(dumps_df: DataFrame) -> DataFrame:
    """Build the history that loading and snapshotting each day of ``dumps_df`` in order would produce."""
    return scd2.with_scd_metadata(
        timeline.versions_of(feed.changes(dumps_df), PRODUCT), PRODUCT
    )


def backfill_history(warehouse: Warehouse, dumps_df: DataFrame) -> int:
    """Overwrite the history table with the result of :func:`build_history_from_dumps`."""
    return warehouse.history.replace(build_history_from_dumps(dumps_df))


def repair_history(warehouse: Warehouse, source_df: DataFrame | None = None) -> int:
    """Rewrite the history with contiguous intervals, one open version per product and no redundant versions.

    Versions are read from ``source_df`` (such as an export) if given, otherwise from the history table itself.
    """
    history = warehouse.history
    with temporary_scratch(warehouse.spark):
        return history.replace(
            versions.repair_versions(
                history.read() if source_df is None else source_df, PRODUCT
            )
        )
