"""Helpers for running streaming queries, and a deduplicating append sink.

None of the streams uses a watermark, because a dump can be redelivered weeks late and must still be processed. Spark's
state store therefore only holds state bounded by the size of the product catalog (one row per product). State that
grows daily is stored in date partitions, and tables are partitioned by id range, so a batch reads and rewrites only the
affected dates and ranges. Every sink is idempotent and order-independent, so Spark can safely replay a batch after a
restart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelflife.operators.calendar import collect_distinct_dates
from shelflife.operators.merge import get_new_records
from shelflife.operators.skew import lookup_join
from shelflife.session import materialize, temporary_scratch
from shelflife.sources.day_folders import DayPartitions
from shelflife.warehouse import Warehouse


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    """Start the streaming query ``name``, or resume it from its checkpoint.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped. Otherwise it processes the
    available data and terminates.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    named_writer = triggered_writer.queryName(f"{warehouse.name}_{name}")
    return named_writer.option(
        "checkpointLocation", checkpoint_folder(warehouse, name)
    ).start()


def checkpoint_folder(warehouse: Warehouse, name: str) -> str:
    """Return the checkpoint location of the streaming query ``name``."""
    return f"{warehouse.root}/streams/{name}"


def foreach_batch_writer(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its id, then removes scratch files."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_with_cleanup
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for a group of streaming queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def append_new_rows(
    target: DayPartitions, df: DataFrame, dedup_keys: Sequence[str]
) -> int:
    """Append rows not already in ``target``, deduplicated on ``dedup_keys``, and return the number written.

    Existing rows are only shuffled if their date and id occur in ``df``.
    """
    existing_df = target.read_as(df.schema, [])
    if target.days():
        keys_df = materialize(df.select("dt", "id").distinct())
        existing_df = lookup_join(
            target.read_as(df.schema, collect_distinct_dates(keys_df)),
            keys_df,
            keys_df.columns,
        )
    return target.append(get_new_records(df, existing_df, dedup_keys)).rows
