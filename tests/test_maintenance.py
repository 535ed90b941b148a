"""Tests for schema evolution, raw partition compaction, fetch retries and rollback, using the small shop data."""

from __future__ import annotations

import json

import pytest
from shelflife.plans.backlog import Backlog
from shelflife.plans.compaction import compact_days
from shelflife.plans.retries import IngestAttempt, ingest_with_retries
from shelflife.plans.rollback import roll_back
from shelflife.sources.day_folders import DayPartitions
from shelflife.streaming.ingest import land_responses, landed_products
from shelflife.streaming.runner import await_all
from tests import small_shop as shop
from tests.small_shop import DAY_1, DAY_2, DAY_3
from tests.support import (
    assert_same_rows,
    with_runtime_failure,
    list_parquet_files,
    make_df,
    to_sorted_tuples,
)


def test_stream_output_is_compacted_per_date_partition(
    spark, warehouse, tmp_path, monkeypatch
):
    responses_df = shop.responses(spark)
    partitions = warehouse.raw.products

    def ingest_batch() -> None:
        responses_df.coalesce(1).write.parquet(str(tmp_path), mode="append")
        await_all(
            land_responses(
                spark.readStream.schema(responses_df.schema).parquet(str(tmp_path)),
                warehouse,
            )
        )

    ingest_batch()
    ingest_batch()
    expected_rows = to_sorted_tuples(landed_products(warehouse))
    day_3_files = list_parquet_files(partitions.location(DAY_3))
    replace_days = DayPartitions.replace_days
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="planned failure"
    ):
        patch.setattr(
            DayPartitions,
            "replace_days",
            lambda self, df, also: replace_days(self, with_runtime_failure(df)),
        )
        compact_days(spark, warehouse.raw.root, [DAY_1])

    for files_before in (2, 1):
        report = compact_days(spark, warehouse.raw.root, [DAY_1, DAY_2])
        assert [
            (stats.rows, stats.files_before, stats.files_after)
            for stats in report.values()
        ] == [(10, files_before, 1)] * 2
        assert to_sorted_tuples(landed_products(warehouse)) == expected_rows
    assert list_parquet_files(partitions.location(DAY_3)) == day_3_files
    ingest_batch()
    assert landed_products(warehouse).count() == 45


def test_failed_attempts_ingest_nothing_and_do_not_block_retries(
    spark, warehouse, tmp_path
):
    shop.ingest_dumps(warehouse, shop.DUMPS)
    stable_page, flaky_page, retired_page = (
        tmp_path / name for name in ("steady", "flaky", "dead")
    )
    stable_page.write_text('[{"id": 1}]')

    def generate_attempts():
        # The first response is deliberately truncated.
        for body in ('[{"id": 2', '[{"id": 2}, null]', "[]"):
            flaky_page.write_text(body)
            url_rows = [
                (page.as_uri(), page == retired_page)
                for page in (stable_page, flaky_page, retired_page)
            ]
            yield make_df(spark, url_rows, "url string, retired boolean")

    attempts = ingest_with_retries(
        generate_attempts(), warehouse.raw.root, DAY_1, tasks=1
    )
    assert attempts == [
        IngestAttempt(DAY_1, 1, 2, 1, 1, False, 5),
        IngestAttempt(DAY_1, 2, 2, 1, 0, True, 2),
    ]


def test_backlog_reprocesses_rolled_back_days(warehouse):
    shop.ingest_dumps(warehouse, shop.DUMPS)
    Backlog(warehouse, warehouse.raw).run()
    roll_back(warehouse, DAY_2)
    assert {step.days[0] for step in Backlog(warehouse, warehouse.raw).run()} == {DAY_3}
    assert_same_rows(shop.read_versions(warehouse), shop.VERSIONS)
    assert_same_rows(warehouse.ledger.read(), shop.LEDGER)
