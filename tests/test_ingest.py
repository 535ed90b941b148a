"""Tests for ingesting API responses into the raw layer. The malformed bodies are synthetic test data."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from shelflife.plans.ingest import fetch_day, import_dumps, ingest
from shelflife.queries import load_expected_sql
from shelflife.queries.landing import ingest_inferred_schema, ingest_raw
from shelflife.sources import http
from shelflife.sources.datasets import read_dataset
from tests.small_shop import DAY_1, DAY_2, DAY_3, make_response_body, responses
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    records,
    run_duckdb,
    to_sorted_tuples,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward):
    return awkward if request.param == "awkward" else data_root / "sf0.01"


def test_ingests_latest_valid_response_per_page(spark, folder):
    landed_df = ingest_raw(spark, str(folder))
    assert_same_rows(
        landed_df.drop("ingested_at"),
        run_duckdb(load_expected_sql("landed_products"), folder),
    )
    ((ingested_at,),) = to_sorted_tuples(landed_df.select("ingested_at").distinct())
    assert ingested_at.endswith("+00:00") and datetime.fromisoformat(ingested_at)


def test_inferred_schema_profile_counts_all_rows(spark, data_root):
    data_dir = data_root / "sf0.001"
    title_profile_df = ingest_inferred_schema(spark, str(data_dir)).where(
        col("column_name") == "title"
    )
    counts_sql = f"SELECT dt, count(*), count(title) FROM ({load_expected_sql('landed_products')}) GROUP BY dt"
    assert_same_rows(
        title_profile_df.select("dt", "day_rows", "filled_rows"),
        to_sorted_tuples(run_duckdb(counts_sql, data_dir)),
    )


def test_import_writes_one_file_per_date_partition(spark, warehouse, awkward):
    result = import_dumps(
        read_dataset(spark, str(awkward), "raw_products").repartition(6),
        warehouse.raw.root,
    )
    assert len(list_parquet_files(warehouse.raw.products.path)) == len(result.locations)


def test_refetch_appends_to_log_and_latest_response_is_ingested(
    spark, warehouse, tmp_path
):
    page = tmp_path / "products.json"
    for body in ('[{"id": 1}]', '[{"id": 2}]'):
        page.write_text(body)
        log_df = fetch_day(
            http.create_url_df(spark, [page.as_uri()]),
            warehouse.raw.root,
            DAY_1,
            tasks=1,
        )
    ingest(log_df, warehouse.raw.root, [DAY_1])
    assert log_df.count() == 2 and to_sorted_tuples(
        warehouse.raw.dumps().select("id")
    ) == [(2,)]
