"""Roll the warehouse back to a point in time so that days with bad data can be reprocessed."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql.functions import col, count_if, when

from shelflife import schemas
from shelflife.functions.clock import run_date, run_time, run_timestamp
from shelflife.operators import scd2
from shelflife.operators.counts import observe_counts
from shelflife.operators.projection import project_to_schema
from shelflife.schemas import PRODUCT
from shelflife.session import materialize, temporary_scratch
from shelflife.sources.tables import Table
from shelflife.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RollbackResult:
    """The number of rows that a rollback removed or changed in one table."""

    removed: int
    changed: int = 0


def roll_back(
    warehouse: Warehouse, cutoff: datetime | date
) -> dict[str, RollbackResult]:
    """Roll back history, staging, daily prices and the backlog ledger to ``cutoff``. Existing defects are not repaired.

    Versions opened after the cutoff are deleted, and those closed after it are reopened. Products loaded after it are
    restored from their open version, with nulls for columns added by schema evolution, or deleted if they have none.
    Rows after the cutoff date are deleted from the other two tables. Raw files are kept, and the serving tables are
    refreshed on the next publish.

    Each table is updated atomically and the rollback is idempotent, so it is safe to rerun after an interruption.
    """
    cutoff = run_time(cutoff)
    report = {
        "history": _roll_back_history(warehouse, cutoff),
        "staging": _roll_back_staging(warehouse, cutoff),
        "daily_prices": _remove_days_after(warehouse.daily_prices, "agg_date", cutoff),
        "ledger": _remove_days_after(warehouse.ledger, "dt", cutoff),
    }
    log.info("rolled back to %s: %s", cutoff, report)
    return report


def _roll_back_history(warehouse: Warehouse, cutoff: datetime) -> RollbackResult:
    history = warehouse.history
    recent_df = warehouse.history.read_recent(cutoff)
    opened_later, closed_later = (
        col(name) > run_timestamp(cutoff) for name in ("valid_from", "valid_to")
    )
    result = RollbackResult(
        *recent_df.agg(
            count_if(opened_later), count_if(~opened_later & closed_later)
        ).first()
    )
    if history.is_written:
        retained_df = recent_df.where(~opened_later).withColumn(
            "valid_to", when(~closed_later, col("valid_to"))
        )
        history.replace_recent(
            cutoff, retained_df, _rollback_progress_label(history, cutoff)
        )
    return result


def _roll_back_staging(warehouse: Warehouse, cutoff: datetime) -> RollbackResult:
    staging = warehouse.staging
    staged_df = warehouse.staging.read()
    if not staging.is_written:
        return RollbackResult(0)
    loaded_later = col("stg_updated_at") > run_timestamp(cutoff)
    open_versions_df = warehouse.history.read_open().join(
        staged_df.where(loaded_later), list(PRODUCT.keys), "left_semi"
    )
    restored_df, observation = observe_counts(
        scd2.latest_versions(open_versions_df, PRODUCT).select(*schemas.STAGING.names)
    )
    affected_count = staged_df.where(loaded_later).count()
    with temporary_scratch(warehouse.spark):
        rolled_back_df = staged_df.where(~loaded_later).unionByName(
            project_to_schema(materialize(restored_df), staging.schema)
        )
        staging.replace(rolled_back_df, _rollback_progress_label(staging, cutoff))
    return RollbackResult(
        affected_count - observation.get["rows"], observation.get["rows"]
    )


def _remove_days_after(
    table: Table, date_column: str, cutoff: datetime
) -> RollbackResult:
    df = table.read()
    is_after_cutoff = col(date_column) > run_date(cutoff)
    if removed_count := df.where(is_after_cutoff).count():
        table.replace(
            df.where(~is_after_cutoff), _rollback_progress_label(table, cutoff)
        )
    return RollbackResult(removed_count)


def _rollback_progress_label(table: Table, cutoff: datetime) -> str | None:
    """Return the table's progress label capped at the cutoff date, so the backlog reprocesses the rolled-back days."""
    return table.label and min(table.label, str(cutoff.date()))
