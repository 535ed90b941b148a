"""Test streaming jobs against batch reference SQL, using out-of-order micro-batches and a simulated crash."""

from __future__ import annotations

import random
from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelflife import feed
from shelflife.plans.restore import restore
from shelflife.queries import load_expected_sql
from shelflife.sources.datasets import read_dataset, stream_dataset
from shelflife.streaming import alerts, categories, ingest, products
from shelflife.streaming.runner import await_all, foreach_batch_writer, start
from tests.support import (
    assert_same_rows,
    reopen_warehouse,
    run_duckdb,
)


def delete_last_commits(warehouse) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after the sink write, so Spark replays the batch."""
    for commits_dir in Path(urlparse(warehouse.root).path).glob("streams/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)


@pytest.fixture
def run_roughly(spark, awkward, warehouse, tmp_path):
    """Run a job over randomly ordered rows in three micro-batches, replaying the second after a restart."""

    def run_with_replay(job, dataset: str = "raw_products"):
        table = pq.read_table(awkward / f"{dataset}.parquet")
        input_dir = tmp_path / f"{dataset}.parquet"
        shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
        input_dir.mkdir()
        for batch_ids in ([0, 1], [2]):
            for batch_id in batch_ids:
                pq.write_table(
                    table.take(shuffled_indices[batch_id::3]),
                    input_dir / f"{batch_id}.parquet",
                )
            delete_last_commits(warehouse)
            await_all(
                job(
                    stream_dataset(spark, str(tmp_path), dataset, files_per_batch=1),
                    reopen_warehouse(warehouse),
                )
            )
        return reopen_warehouse(warehouse)

    return run_with_replay


@pytest.fixture
def assert_as_stated(awkward):
    def assert_matches_sql(result_df, query_name: str) -> None:
        expected = run_duckdb(load_expected_sql(query_name), awkward)
        expected = expected.drop_columns(
            [column for column in expected.schema.names if column == "partition_key"]
        )
        assert_same_rows(result_df.select(*expected.schema.names), expected)

    return assert_matches_sql


def test_each_response_is_ingested_or_rejected_exactly_once(
    spark, awkward, run_roughly, assert_as_stated
):
    warehouse = run_roughly(ingest.land_responses, "api_responses")
    assert_as_stated(
        feed.with_feed_column_names(ingest.landed_products(warehouse)),
        "stream_ingest_raw",
    )
    usable_responses_sql = load_expected_sql("fragments/usable_responses")
    expected_rejects = run_duckdb(
        f"SELECT response_id FROM api_responses ANTI JOIN ({usable_responses_sql}) USING (response_id)",
        awkward,
    )
    assert_same_rows(
        spark.read.parquet(warehouse.raw.rejected_responses.path).select("response_id"),
        expected_rejects,
    )


def test_deduplication_emits_each_observation_exactly_once(
    run_roughly, assert_as_stated
):
    assert_as_stated(
        products.read_deduplicated_feed(run_roughly(products.deduplicate_feed)),
        "stream_dedup_feed",
    )


def test_late_arriving_rows_are_merged_into_scd2_history(run_roughly, assert_as_stated):
    assert_as_stated(
        run_roughly(products.maintain_history).history.read(), "stream_scd2_history"
    )


def test_daily_prices_do_not_double_count_rows(run_roughly, assert_as_stated):
    assert_as_stated(
        run_roughly(categories.maintain_daily_prices).daily_prices.read(),
        "stream_daily_category_prices",
    )


def test_price_alerts_are_not_duplicated(spark, awkward, run_roughly, assert_as_stated):
    alerts_job = partial(
        alerts.watch_prices, products=read_dataset(spark, str(awkward), "stg_products")
    )
    assert_as_stated(
        alerts.read_price_alerts(run_roughly(alerts_job)), "stream_price_alerts"
    )


def test_history_stream_rejects_externally_built_history(spark, awkward, warehouse):
    restore(warehouse, str(awkward), ["product_history"])
    with pytest.raises(ValueError, match="not built by this stream"):
        products.maintain_history(
            stream_dataset(spark, str(awkward), "raw_products"), warehouse
        )


def test_stream_failure_stops_other_queries(spark, awkward, warehouse):
    def fail_batch(*_):
        raise RuntimeError("planned failure")

    stream_df = stream_dataset(spark, str(awkward), "raw_products")
    long_running_query = start(
        stream_df.writeStream.format("noop"), warehouse, "endless", every="1 second"
    )
    with pytest.raises(StreamingQueryException, match="planned failure"):
        await_all(
            [
                long_running_query,
                start(
                    foreach_batch_writer(stream_df, fail_batch),
                    warehouse,
                    "failing",
                    every=None,
                ),
            ]
        )
    assert not long_running_query.isActive
