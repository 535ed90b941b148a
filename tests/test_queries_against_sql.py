"""Compare every query that has an exact result with its reference SQL, run in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from shelflife import queries
from shelflife.operators.skew import HOT_KEY_ROWS_SETTING
from shelflife.queries import load_expected_sql
from shelflife.queries.directory import all_queries
from tests.support import assert_same_rows, run_duckdb, write_datasets

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(
    QUERIES.keys()
    & {path.stem for path in Path(queries.__file__).parent.glob("sql/*.sql")}
)
SKEW_AWARE_QUERIES = [
    "backfill_history",
    "category_moves",
    "dedup_by_key",
    "edits_as_of_join",
    "history_change_log",
    "history_integrity_audit",
    "history_repair",
    "history_with_delistings",
    "key_history",
    "price_cut_check",
    "price_lifetimes",
    "price_outliers",
    "relisted_product_groups",
    "replay_run_history",
    "scd2_apply",
    "splice_late_rows",
    "stream_price_alerts",
    "temporary_discounts",
    "top_price_movers",
]
# Scenario name -> (dataset, session settings, query names).
SCENARIOS = {
    "sample": ("sample", {}, QUERIES_WITH_SQL),
    "awkward": (
        "awkward",
        {"spark.sql.session.timeZone": "America/New_York"},
        QUERIES_WITH_SQL,
    ),
    "hot_keys": ("awkward", {HOT_KEY_ROWS_SETTING: "8"}, SKEW_AWARE_QUERIES),
    "empty": ("empty", {}, sorted(QUERIES)),
}


@pytest.fixture(scope="module")
def folders(data_root, awkward, tmp_path_factory) -> dict[str, Path]:
    empty_dir = write_datasets(tmp_path_factory.mktemp("empty"))
    return {"sample": data_root / "sf0.01", "awkward": awkward, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected test case. Small queries mostly wait, so several run concurrently."""

    def run_query(scenario: str, query_name: str) -> pa.Table:
        dataset, settings, _ = SCENARIOS[scenario]
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return QUERIES[query_name](session, str(folders[dataset])).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["trial"], params["name"]) for params in selected_params]
    # PySpark cannot start its first streaming queries from multiple threads at once.
    batch_pool = ThreadPoolExecutor(5)
    stream_pool = ThreadPoolExecutor(1)
    yield {
        case: (stream_pool if case[1].startswith("stream") else batch_pool).submit(
            run_query, *case
        )
        for case in cases
    }
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("trial", "name"),
    [(trial, name) for trial in SCENARIOS for name in SCENARIOS[trial][2]],
)
def test_query_returns_expected_rows(folders, results, trial, name):
    expected = (
        run_duckdb(load_expected_sql(name), folders[SCENARIOS[trial][0]])
        if name in QUERIES_WITH_SQL
        else []
    )
    assert_same_rows(results[trial, name].result(), expected)
