"""Compare sketch estimates with exact results on edge-case data and on groups far beyond sketch capacity."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from shelflife.queries import estimates
from tests.support import records, run_duckdb, write_datasets

# Five days of 120,000 rows each. Id 1 has a third of the rows, id 2 about 4% and id 3 under 1%. Other ids shift daily.
_LARGE_FEED_SQL = """
SELECT CASE WHEN n % 3 = 0 THEN 1 WHEN n % 27 = 1 THEN 2 WHEN n % 150 = 2 THEN 3 ELSE n + 20000 * day END AS id,
    CASE WHEN n % 10 > 0 THEN 'large' WHEN n % 100 > 0 THEN 'small' END AS category,
    exp(hash(n, day) % 100000 / 1e4) AS price, DATE '2026-01-02' + 2 * day::INT AS dt
FROM range(120000) AS rows(n), range(5) AS days(day)
"""


@pytest.fixture(scope="module", params=["awkward", "large"])
def folder(request, awkward, tmp_path_factory) -> Path:
    if request.param == "awkward":
        return awkward
    large_dir = write_datasets(tmp_path_factory.mktemp("large"))
    duckdb.sql(_LARGE_FEED_SQL).write_parquet(str(large_dir / "raw_products.parquet"))
    return large_dir


def join_with_exact_results(
    spark, query, data_dir: Path, exact_sql: str, join_keys: list[str]
) -> list[dict]:
    """Full outer join the results of ``query`` and ``exact_sql``. The SQL can read non-null-id rows from ``feed``."""
    join_condition = " AND ".join(
        f"found.{key} IS NOT DISTINCT FROM exact.{key}" for key in join_keys
    )
    sql = f"""
        WITH feed AS (FROM raw_products WHERE id IS NOT NULL), exact AS ({exact_sql})
        SELECT found.*, exact.* EXCLUDE ({", ".join(join_keys)}) FROM found FULL JOIN exact ON {join_condition}
    """
    rows = records(
        run_duckdb(sql, data_dir, found=query(spark, str(data_dir)).toArrow())
    )
    assert rows
    return rows


def test_approx_distinct_products_within_tolerance(spark, folder):
    exact_sql = """
        SELECT category, date_trunc('week', dt)::DATE AS week_start, count(*) AS n, count(DISTINCT id) AS ids
        FROM feed GROUP BY GROUPING SETS ((category, week_start), (category))
    """
    for row in join_with_exact_results(
        spark,
        estimates.approx_distinct_products,
        folder,
        exact_sql,
        ["category", "week_start"],
    ):
        assert row["row_count"] == row["n"]
        assert row["distinct_products"] == pytest.approx(row["ids"], rel=0.05, abs=2)


def test_approx_price_quantiles_within_tolerance(spark, folder):
    exact_sql = """
        SELECT dt, category, list(price) AS prices
        FROM (SELECT dt, category, max(price) AS price FROM feed WHERE price IS NOT NULL GROUP BY dt, category, id)
        GROUP BY ALL
    """
    for row in join_with_exact_results(
        spark, estimates.approx_price_quantiles, folder, exact_sql, ["dt", "category"]
    ):
        prices = row["prices"]
        assert row["price_count"] == len(prices)
        for estimate, quantile in (
            (row["p50"], 0.5),
            (row["p90"], 0.9),
            (row["p99"], 0.99),
        ):
            assert estimate in prices
            assert sum(price < estimate for price in prices) <= (quantile + 0.01) * len(
                prices
            )
            assert sum(price <= estimate for price in prices) >= (
                quantile - 0.01
            ) * len(prices)


def test_approx_frequent_ids_within_tolerance(spark, folder):
    exact_sql = """
        SELECT dt, id, count(*) AS n, sum(n) OVER (PARTITION BY dt)::BIGINT AS total
        FROM feed GROUP BY dt, id QUALIFY n >= 0.01 * total
    """
    for row in join_with_exact_results(
        spark, estimates.approx_frequent_ids, folder, exact_sql, ["dt", "id"]
    ):
        assert row["n"] is not None, "a rare id was reported"
        if row["id"] is None:
            assert row["n"] <= 0.02 * row["total"], "a frequent id was missed"
        else:
            assert row["day_rows"] == row["total"]
            assert abs(row["estimated_rows"] - row["n"]) <= 0.01 * row["total"]


def test_approx_catalog_overlap_within_tolerance(spark, folder):
    exact_sql = """
        WITH days AS (SELECT dt, list(DISTINCT id) AS ids FROM feed GROUP BY dt)
        SELECT a.dt AS first_dt, b.dt AS second_dt, list_unique(a.ids || b.ids)::BIGINT AS either,
            len(a.ids) + len(b.ids) - either AS shared
        FROM days AS a JOIN days AS b ON a.dt < b.dt
    """
    for row in join_with_exact_results(
        spark,
        estimates.approx_catalog_overlap,
        folder,
        exact_sql,
        ["first_dt", "second_dt"],
    ):
        tolerance = max(0.05 * row["either"], 2)
        assert abs(row["either_products"] - row["either"]) <= tolerance
        assert abs(row["shared_products"] - row["shared"]) <= tolerance
        assert 0 <= row["shared_products"] <= row["either_products"]
