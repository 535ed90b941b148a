"""Streams that incrementally update the product-level tables from the feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from shelflife import feed, schemas
from shelflife.plans.late import splice_history
from shelflife.plans.rebuild import build_history_from_dumps
from shelflife.plans.staging import merge_into_staging
from shelflife.schemas import PRODUCT
from shelflife.session import materialize
from shelflife.sources.id_ranges import IdRanges
from shelflife.sources.tables import PartitionFilter
from shelflife.streaming.runner import append_new_rows, foreach_batch_writer, start
from shelflife.warehouse import Warehouse

log = logging.getLogger(__name__)

# These columns form the deduplication key. The image and the ingestion timestamp are excluded.
_DEDUPLICATED_FEED_SCHEMA = StructType(
    [schemas.FEED[name] for name in ("dt", "id", *PRODUCT.attributes)]
)


def deduplicate_feed(
    dumps: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Start a stream that appends each distinct observation once, no matter how often or how late it is redelivered.

    Use :func:`read_deduplicated_feed` to read the output.
    """

    def append_batch(batch_df: DataFrame, _: int) -> None:
        append_new_rows(warehouse.streamed("distinct_feed"), batch_df, batch_df.columns)

    observations_df = dumps.select(*_DEDUPLICATED_FEED_SCHEMA.names).dropna(subset="id")
    return [
        start(
            foreach_batch_writer(observations_df, append_batch),
            warehouse,
            "distinct_feed",
            every,
        )
    ]


def read_deduplicated_feed(warehouse: Warehouse) -> DataFrame:
    """Read all observations written by :func:`deduplicate_feed`."""
    return warehouse.streamed("distinct_feed").read_as(_DEDUPLICATED_FEED_SCHEMA)


def aggregate_latest_products(dumps: DataFrame) -> DataFrame:
    """Return the latest observation of each product as a streaming aggregate.

    ``max`` is independent of arrival order and is partially aggregated before the shuffle, so a hot key sends only one
    row per task to the state store.
    """
    latest = F.max(struct("dt", *PRODUCT.attributes)).alias("latest")
    return (
        feed.filter_with_product_id(feed.cast_to_staging_types(dumps))
        .groupBy(*PRODUCT.keys)
        .agg(latest)
        .select(*PRODUCT.keys, "latest.*")
    )


def maintain_staging(
    dumps: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert streamed products into staging, and quarantine rows without an id.

    A late-arriving row never overwrites a streamed row with a later date. Streamed rows are only compared with each
    other, so the latest one replaces any row staged before the stream began, regardless of that row's timestamp.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first: the merge reads the batch twice, and each read would load and commit the state.
        updates_df = materialize(feed.to_staging_rows(batch_df))
        report = merge_into_staging(
            warehouse, updates_df, ranges=IdRanges.touched_by(updates_df)
        )
        log.info(
            "batch %d has rewritten %d rows of %s",
            batch_id,
            report.staged_rows,
            warehouse.staging.name,
        )

    def quarantine_batch(missing_id_df: DataFrame, batch_id: int) -> None:
        write_result = warehouse.set_aside(
            f"streamed_without_id/batch={batch_id}"
        ).replace_days(missing_id_df)
        log.info(
            "set aside %d rows without an id from batch %d", write_result.rows, batch_id
        )

    return [
        start(
            foreach_batch_writer(
                aggregate_latest_products(dumps), merge_batch, "update"
            ),
            warehouse,
            "staging",
            every,
        ),
        start(
            foreach_batch_writer(
                feed.filter_missing_product_id(feed.cast_to_staging_types(dumps)),
                quarantine_batch,
            ),
            warehouse,
            "rows_without_id",
            every,
        ),
    ]


def maintain_history(
    dumps: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Merge streamed rows, including late arrivals, into the history table so that it matches a full backfill."""
    history = warehouse.history
    archive = warehouse.streamed("history_feed")
    if history.is_written and not archive.days():
        raise ValueError(
            f"{history.name} was not built by this stream, which cannot know what it has been made from"
        )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        write_result = archive.append(batch_df)
        days = sorted(write_result.locations)
        incoming_df = archive.read_landing(schemas.OBSERVATION, write_result)
        ranges = IdRanges.touched_by(incoming_df)
        if days and history.is_written:
            replay_df = archive.read_as(
                schemas.OBSERVATION, (day for day in archive.days() if day >= days[0])
            )
            splice_history(warehouse, incoming_df, replay_df, days, ranges)
        elif days:
            history.replace_parts(
                PartitionFilter(ranges=ranges), build_history_from_dumps(incoming_df)
            )

    return [
        start(
            foreach_batch_writer(
                feed.filter_with_product_id(feed.cast_to_staging_types(dumps)),
                merge_batch,
            ),
            warehouse,
            "history",
            every,
        )
    ]
