"""Tests for processing a multi-day backlog and late-arriving data."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from shelflife.plans.backlog import Backlog, Step
from shelflife.plans.corrections import update_products
from tests import small_shop as shop
from tests.small_shop import DAY_1, DAY_2, DAY_3, DAYS
from tests.support import (
    assert_same_rows,
    with_runtime_failure,
    reopen_warehouse,
    session_settings,
    get_shuffle_write_counts,
    to_sorted_tuples,
)


def run_backlog(warehouse, max_steps: int | None = None, **options) -> list[Step]:
    return Backlog(warehouse, warehouse.raw, **options).run(max_steps)


def assert_caught_up(warehouse) -> None:
    assert_same_rows(warehouse.staging.read(), shop.STAGED)
    assert_same_rows(shop.read_versions(warehouse), shop.VERSIONS)
    assert_same_rows(warehouse.ledger.read(), shop.LEDGER)


def test_backlog_runs_each_step_once_across_restarts(warehouse):
    shop.ingest_dumps(warehouse, shop.DUMPS)
    completed_steps = []
    while steps := run_backlog(reopen_warehouse(warehouse), max_steps=1):
        completed_steps += steps
    assert completed_steps == [
        Step(name, [day]) for day in DAYS for name in ("upsert", "snapshot", "ledger")
    ]
    assert_caught_up(warehouse)


def make_lamp_rows(count: int, price: float) -> list[tuple]:
    return [
        (product_id, "Lamp", price, "home", "bright", 4.0, 1)
        for product_id in range(count)
    ]


def test_incremental_load_does_not_shuffle_staging_or_history(spark, warehouse):
    shop.ingest_dumps(
        warehouse,
        {
            DAY_1: make_lamp_rows(2000, 1.0),
            DAY_2: make_lamp_rows(10, 2.0),
            DAY_3: make_lamp_rows(10, 3.0),
        },
    )
    run_backlog(warehouse, max_steps=3)
    last_stage_id = max(get_shuffle_write_counts(spark))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run_backlog(reopen_warehouse(warehouse))
    assert (
        sum(
            count
            for stage_id, count in get_shuffle_write_counts(spark).items()
            if stage_id > last_stage_id
        )
        < 500
    )
    assert to_sorted_tuples(warehouse.ledger.read())[-1] == (
        DAY_3,
        10,
        0,
        0,
        10,
        2000,
        2020,
    )


def test_failed_write_leaves_bucketed_tables_unchanged(warehouse):
    shop.ingest_dumps(warehouse, shop.DUMPS)
    run_backlog(warehouse, max_steps=4)
    staging = warehouse.staging
    history = warehouse.history
    for write, df in (
        (staging.replace_aligned, staging.read()),
        (history.replace_open, history.read()),
    ):
        with pytest.raises(Exception, match="planned failure"):
            write(with_runtime_failure(df), str(DAY_3))
    assert len(run_backlog(reopen_warehouse(warehouse))) == 5
    assert_caught_up(warehouse)


def test_staging_update_propagates_to_history_and_unchanged_day_completes(warehouse):
    shop.ingest_dumps(warehouse, shop.DUMPS | {DAY_3: shop.DUMPS[DAY_2]})
    run_backlog(warehouse, max_steps=3)
    update_products(warehouse, "product_id = 4", {"price": 9.0})
    assert len(run_backlog(warehouse, max_steps=99)) == 6
    expected_versions = [
        (4, 15.0, "wired", DAY_1, DAY_2),
        (4, 9.0, "wired", DAY_2, None),
    ]
    assert_same_rows(
        shop.read_versions(warehouse).where("product_id = 4"), expected_versions
    )


@pytest.mark.parametrize("missed", [DAY_1, DAY_2], ids=str)
def test_late_arriving_day_matches_in_order_load(warehouse, missed):
    shop.ingest_dumps(
        warehouse, {day: shop.DUMPS[day] for day in DAYS if day != missed}
    )
    run_backlog(warehouse)
    shop.ingest_dumps(warehouse, {missed: shop.DUMPS[missed]})
    assert run_backlog(warehouse) == [Step("splice", [missed])]
    assert_caught_up(warehouse)
