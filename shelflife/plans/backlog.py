"""Load the backlog of unprocessed dumps in resumable steps.

Each day has three steps: upsert into staging, snapshot staging, and write the ledger entry.
Each step is a single atomic write labelled with its date, so the three labels act as checkpoints for the next step.
A day that arrives after later days have been processed is missing from the ledger and is backfilled last.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, posexplode, zeroifnull

from shelflife.functions.clock import run_date
from shelflife.operators.calendar import (
    create_dates_df,
    collect_distinct_dates,
    is_in_dates,
)
from shelflife.plans import marts
from shelflife.plans.late import take_in_late_days
from shelflife.plans.staging import last_staged_day, stage_rows
from shelflife.raw import DumpSource
from shelflife.sources.tables import Table
from shelflife.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS_PER_DAY = 3


@dataclass(frozen=True)
class Step:
    """An ``upsert``, ``snapshot`` or ``ledger`` step for one day, or a ``splice`` step that backfills missed days."""

    name: str
    days: list[date]


@dataclass(frozen=True)
class Backlog:
    """Resumable loader for the pending days of ``source``, usually the warehouse's raw zone.

    Set ``first_day`` if other jobs have already loaded the days before it.
    """

    warehouse: Warehouse
    source: DumpSource
    first_day: date = date.min

    def __post_init__(self) -> None:
        self.warehouse.prepare_for_daily_loads()

    def run(self, max_steps: int | None = None) -> list[Step]:
        """Run the pending steps, up to ``max_steps`` if given, and return those completed."""
        handlers = {
            "upsert": self._upsert,
            "snapshot": self._snapshot,
            "ledger": self._enter,
            "splice": self._splice,
        }
        completed_steps = []
        while (max_steps is None or len(completed_steps) < max_steps) and (
            step := self.next_step()
        ):
            log.info("%s of %s to %s", step.name, step.days[0], step.days[-1])
            handlers[step.name](step.days)
            completed_steps.append(step)
        return completed_steps

    def next_step(self) -> Step | None:
        """Return the next pending step based only on persisted state, or ``None`` if the backlog is empty."""
        warehouse = self.warehouse
        last_staged, last_snapshotted, last_recorded = map(
            _last_processed_day,
            (warehouse.staging, warehouse.history, warehouse.ledger),
        )
        available_days = [day for day in self.source.days() if day >= self.first_day]
        pending_days_by_step = {
            "snapshot": [
                day for day in available_days if last_snapshotted < day <= last_staged
            ],
            "ledger": [
                day for day in available_days if last_recorded < day <= last_snapshotted
            ],
            "upsert": [day for day in available_days if last_staged < day],
        }
        for name, days in pending_days_by_step.items():
            if days:
                return Step(name, days[:1])
        missed_days = sorted(
            set(available_days) - set(collect_distinct_dates(warehouse.ledger.read()))
        )
        return Step("splice", missed_days) if missed_days else None

    def _upsert(self, days: list[date]) -> None:
        if (last_staged := last_staged_day(self.warehouse)) > days[0]:
            raise ValueError(
                f"another job has loaded staging up to {last_staged}; start after that day"
            )
        stage_rows(self.warehouse, self.source.dumps(days), days, label=str(days[0]))

    def _snapshot(self, days: list[date]) -> None:
        marts.snapshot(self.warehouse, days[0], label=str(days[0]))

    def _enter(self, days: list[date]) -> None:
        warehouse = self.warehouse
        counts_df = _compute_daily_counts(
            days, self.source.dumps(days), warehouse.history.read_recent(days[0])
        )
        row_count_columns = {
            "staged_rows": _row_count_after_each_day(
                warehouse.staging, col("inserted")
            ),
            "history_rows": _row_count_after_each_day(
                warehouse.history, col("inserted") + col("changed")
            ),
        }
        earlier_entries_df = warehouse.ledger.read().where(
            col("dt") < run_date(days[0])
        )
        warehouse.ledger.replace(
            earlier_entries_df.unionByName(counts_df.withColumns(row_count_columns)),
            label=str(days[-1]),
        )

    def _splice(self, days: list[date]) -> None:
        """Backfill missed days. Later ledger entries are recomputed too, as their changes may move to a missed day."""
        ledger = self.warehouse.ledger
        take_in_late_days(
            self.warehouse,
            days,
            through=_last_processed_day(ledger),
            source=self.source,
        )
        self._enter(
            sorted(
                {
                    *days,
                    *(
                        day
                        for day in collect_distinct_dates(ledger.read())
                        if day > days[0]
                    ),
                }
            )
        )


def _last_processed_day(table: Table) -> date:
    label = table.label
    return date.fromisoformat(label) if label else date.min


def _compute_daily_counts(
    days: list[date], dumps_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Compute daily ledger counts. Changes come from the stored history, not the dumps, to reflect what was written."""
    raw_counts_df = dumps_df.select(
        "dt",
        lit(1).alias("raw_rows"),
        col("id").isNull().cast("int").alias("rejected_rows"),
    )
    # A change closes one version and opens another, so new products = versions opened - versions closed.
    boundaries_df = history_df.select(
        posexplode(array("valid_from", "valid_to").cast("array<date>")).alias(
            "changed", "dt"
        )
    )
    version_counts_df = boundaries_df.where(is_in_dates("dt", days)).withColumn(
        "inserted", 1 - 2 * col("changed")
    )

    events_df = create_dates_df(dumps_df.sparkSession, days)
    for counts_df in (raw_counts_df, version_counts_df):
        events_df = events_df.unionByName(counts_df, allowMissingColumns=True)
    count_columns = ("raw_rows", "rejected_rows", "inserted", "changed")
    return events_df.groupBy("dt").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    )


def _row_count_after_each_day(table: Table, rows_added: Column) -> Column:
    """Return the current row count minus ``rows_added`` on later days. The window holds one row per day in the step."""
    later_days_window = Window.orderBy(desc("dt")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return table.read().count() - zeroifnull(F.sum(rows_added).over(later_days_window))
