"""Test reports against hand-computed results, with one case per business rule."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from shelflife.queries import history, quality, reports
from tests.support import assert_same_rows, write_datasets

TICK = timedelta(microseconds=1)


def day_date(day: int) -> date:
    return day_timestamp(day).date()


def day_timestamp(day: float) -> datetime:
    """Convert a possibly fractional day number to a timestamp, where day 1 is midnight on 2025-11-01."""
    return datetime(2025, 10, 31) + timedelta(days=day)


def make_feed_row(
    day: int,
    product_id: int | None,
    price: float | None,
    category: str | None = "a",
    **overrides,
) -> dict:
    return {
        "dt": day_date(day),
        "id": product_id,
        "price": price,
        "category": category,
        "ingested_at": "",
    } | overrides


def make_version_row(
    scd_id: str,
    product_id: int | None,
    price: float | None,
    start: datetime,
    end: datetime | None = None,
) -> dict:
    row = {"scd_id": scd_id, "product_id": product_id, "price": price, "category": "a"}
    return row | {"valid_from": start, "valid_to": end}


def make_job_runs(*runs: tuple) -> list[tuple]:
    """Build job runs with descending ids from (job, data day, run time[, status]). Status defaults to success."""
    return [
        (-n, job, day_date(dt), day_timestamp(run_time), *(status or ["success"]))
        for n, (job, dt, run_time, *status) in enumerate(runs)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **datasets: query(
        spark, str(write_datasets(tmp_path, **datasets))
    )


def test_reloading_old_day_between_snapshots_is_recorded_as_change(run):
    feed = [
        make_feed_row(1, 1, 9.0),
        make_feed_row(1, 1, 10.0),
        make_feed_row(2, 1, 20.0),
        make_feed_row(2, 2, 5.0),
        make_feed_row(3, 1, 30.0),
    ]
    in_order_runs = [
        ("stage", 1, 1),
        ("snapshot", 1, 1.5),
        ("stage", 2, 2),
        ("snapshot", 2, 2.5),
    ]
    reload_runs = [("stage", 1, 3), ("stage", 3, 3.25, "failed"), ("snapshot", 3, 3.5)]
    reverted_runs = [
        ("stage", 3, 4),
        ("snapshot", 3, 4.25, None),
        ("stage", 1, 4.5),
        ("snapshot", 3, 5),
    ]
    job_runs = make_job_runs(*in_order_runs, *reload_runs, *reverted_runs)
    result_df = run(history.replay_run_history, raw_products=feed, job_runs=job_runs)
    assert_same_rows(
        result_df.select("product_id", "run_id", "price", "valid_from", "valid_to"),
        [
            (1, -1, 10.0, day_timestamp(1.5), day_timestamp(2.5)),
            (1, -3, 20.0, day_timestamp(2.5), day_timestamp(3.5)),
            (1, -6, 10.0, day_timestamp(3.5), None),
            (2, -3, 5.0, day_timestamp(2.5), None),
        ],
    )


def test_delisting_requires_a_dump_and_relisting_opens_new_version(run):
    feed = [
        make_feed_row(1, 1, 1.0),
        make_feed_row(3, 1, 1.0, description="new"),
        make_feed_row(4, None, 1.0),
        make_feed_row(5, 1, 1.0),
    ]
    result_df = run(
        history.history_with_delistings, raw_products=[*feed, make_feed_row(6, 1, None)]
    )
    assert_same_rows(
        result_df.select("price", "valid_from", "valid_to", "end_reason"),
        [
            (1.0, day_date(1), day_date(4), "delisted"),
            (1.0, day_date(5), day_date(6), "changed"),
            (None, day_date(6), None, None),
        ],
    )


def test_price_cut_lookback_excludes_price_that_ended_exactly_720_hours_earlier(run):
    prices = {
        1: [
            (5.0, day_timestamp(0)),
            (10.0, day_timestamp(1)),
            (8.0, day_timestamp(31)),
        ],
        2: [
            (5.0, day_timestamp(0)),
            (10.0, day_timestamp(1) + TICK),
            (8.0, day_timestamp(31)),
        ],
        3: [
            (8.0, day_timestamp(0)),
            (0.0, day_timestamp(1)),
            (10.0, day_timestamp(2)),
            (8.0, day_timestamp(3)),
        ],
        None: [(9.0, day_timestamp(0)), (1.0, day_timestamp(1))],
    }
    versions = [
        make_version_row(f"{key}-{n}", key, *row, end=day_timestamp(0))
        for key in prices
        for n, row in enumerate(prices[key])
    ]
    result_df = run(reports.price_cut_check, product_history=versions).select(
        "scd_id", "lowest_30d", "is_new_low"
    )
    assert_same_rows(
        result_df, [("1-2", 10.0, True), ("2-2", 5.0, False), ("3-3", 8.0, False)]
    )


def test_price_lifetimes_treats_current_prices_as_right_censored(run):
    prices = {
        1: [(1.0, 1), (1.0, 2), (2.0, 3.9), (3.0, 8)],
        2: [(None, 1), (4.0, 2), (None, 4), (5.0, 9)],
    }
    prices[3] = [(1.0, 6)]
    versions = [
        make_version_row(f"{key}-{start}", key, price, day_timestamp(start))
        for key in prices
        for price, start in prices[key]
    ]
    # Lifetimes of 2, 5 and 2 days are complete; those of 1, 0 and 3 days are right-censored.
    result_df = run(reports.price_lifetimes, product_history=versions)
    assert_same_rows(result_df, [("a", 2, 4, 2, 0.5), ("a", 5, 1, 1, 0.0)])


def test_price_index_chains_only_products_in_same_category_in_both_dumps(run):
    prices = {
        1: {1: 10.0, 2: 10.0, 3: 0.0},
        3: {1: 20.0, 2: 80.0, 3: 5.0, 4: 999.0},
        4: {1: 10.0},
        5: {2: 1.0},
    }
    feed = [make_feed_row(day, *row) for day in prices for row in prices[day].items()]
    result_df = run(
        reports.category_price_index,
        raw_products=[*feed, make_feed_row(3, 1, 15.0), make_feed_row(4, 4, 1.0, "b")],
    )
    expected = [
        (1, 0, 1.0, 100.0),
        (3, 2, 4.0, 400.0),
        (4, 1, 0.5, 200.0),
        (5, 0, 1.0, 200.0),
    ]
    assert_same_rows(
        result_df,
        [
            *(("a", day_date(day), *metrics) for day, *metrics in expected),
            ("b", day_date(4), 0, 1.0, 100.0),
        ],
    )


def test_prices_are_weighted_by_duration_within_each_month(run):
    versions = [
        make_version_row("ten days", 1, 10.0, day_timestamp(11), day_timestamp(21)),
        make_version_row("overlapping and open", 1, 40.0, day_timestamp(11)),
        make_version_row("reversed", 1, 99.0, day_timestamp(5), day_timestamp(2)),
        make_version_row("no price", 1, None, day_timestamp(1)),
        make_version_row("next year", 2, 1.0, day_timestamp(62)),
    ]
    assert_same_rows(
        run(reports.time_weighted_prices, product_history=versions),
        [
            (1, date(2025, 11, 1), 30.0, 30.0, 10.0, 40.0),
            (1, date(2025, 12, 1), 31.0, 40.0, 40.0, 40.0),
        ],
    )


def test_daily_catalog_diff_detects_each_change_type(run):
    prices = {
        1: {1: 5.0, 2: None, 3: 1.0},
        3: {1: 5.0, 2: 2.0, 4: 4.0},
        4: {1: 5.0, 2: 2.0, 3: 3.0, 4: 4.0},
    }
    feed = [make_feed_row(day, *row) for day in prices for row in prices[day].items()]
    assert_same_rows(
        run(
            quality.daily_catalog_diff,
            raw_products=[*feed, make_feed_row(3, 1, 4.0), make_feed_row(3, 1, None)],
        ),
        [
            (day_date(3), 2, "repriced", None, 2.0),
            (day_date(3), 3, "removed", 1.0, None),
            (day_date(3), 4, "added", None, 4.0),
            (day_date(4), 3, "returned", None, 3.0),
        ],
    )


def test_temporary_discount_requires_return_to_exact_original_price(run):
    prices = {
        1: [10.0, 8.0, 8.0, 10.0],
        2: [10.0, 8.0, 9.0, 10.0],
        3: [10.0, 0.0, 10.0],
        4: [10.0, 12.0, 10.0, 8.0],
    }
    versions = [
        make_version_row(f"{key}-{n}", key, price, day_timestamp(n))
        for key in prices
        for n, price in enumerate(prices[key])
    ]
    result_df = run(reports.temporary_discounts, product_history=versions)
    assert_same_rows(
        result_df, [("1-1", 1, day_timestamp(1), day_timestamp(3), 10.0, 8.0, 0.2)]
    )


def test_volume_check_flags_dumps_below_80_percent_of_trailing_week_median(run):
    product_counts = {1: 10, 2: 8, 3: 7, 10: 7}
    feed = [
        make_feed_row(day, product_id, 1.0)
        for day, count in product_counts.items()
        for product_id in range(count)
    ]
    assert_same_rows(
        run(
            quality.dump_volume_check,
            raw_products=[*feed, *feed, make_feed_row(2, 99, 1.0, "b")],
        ),
        [
            (day_date(1), "a", 10, None, False),
            (day_date(2), "a", 8, 10.0, False),
            (day_date(2), "b", 1, None, False),
            (day_date(3), "a", 7, 9.0, True),
            (day_date(3), "b", 0, 1.0, True),
            (day_date(10), "a", 7, 7.0, False),
        ],
    )


def test_rows_ingested_after_last_successful_load_count_as_unloaded(run):
    ingestions = [
        (1, day_timestamp(1)),
        (1, day_timestamp(1.5)),
        (1, day_timestamp(1.5) + TICK),
        (2, day_timestamp(2)),
    ]
    feed = [
        make_feed_row(day, 1, 1.0, ingested_at=f"{timestamp.isoformat()}+00:00")
        for day, timestamp in ingestions
    ]
    job_runs = make_job_runs(
        ("stage", 1, 1.25),
        ("stage", 1, 1.5),
        ("stage", 1, 3, "failed"),
        ("snapshot", 2, 3),
    )
    result_df = run(quality.load_coverage, raw_products=feed, job_runs=job_runs)
    assert_same_rows(
        result_df,
        [(day_date(1), 2, day_timestamp(1.5), 3, 1), (day_date(2), 0, None, 1, 1)],
    )


def test_reports_only_net_catalog_changes_between_november_1_and_december_1(run):
    versions = [
        make_version_row("old", 1, 1.0, day_timestamp(0), day_timestamp(31)),
        make_version_row("from the last moment", 1, 2.0, day_timestamp(31)),
        make_version_row("before", 2, 1.0, day_timestamp(1), day_timestamp(5)),
        make_version_row("undone", 2, 2.0, day_timestamp(5), day_timestamp(9)),
        make_version_row("after", 2, 1.0, day_timestamp(9)),
        make_version_row("gone", 3, 1.0, day_timestamp(0), day_timestamp(31)),
        make_version_row("new", 4, 1.0, day_timestamp(1) + TICK),
        make_version_row("come and gone", 5, 1.0, day_timestamp(5), day_timestamp(9)),
    ]
    assert_same_rows(
        run(history.catalog_changes_between, product_history=versions),
        [
            (1, "changed", "old", "from the last moment", "price"),
            (3, "removed", "gone", None, None),
            (4, "added", None, "new", None),
        ],
    )
