"""Streaming ingestion of API responses into the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from shelflife import feed, schemas
from shelflife.functions.clock import format_iso_timestamp
from shelflife.operators import responses as answers
from shelflife.operators.flatten import flatten
from shelflife.streaming.runner import checkpoint_folder, foreach_batch_writer, start
from shelflife.warehouse import Warehouse

_STREAM_NAME = "raw_products"
_LANDED_SCHEMA = StructType(
    [
        schemas.RESPONSE["response_id"],
        StructField("element_no", IntegerType()),
        *feed.RAW_FEED_SCHEMA,
    ]
)


def land_responses(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Append products from valid responses to their daily raw partition, and record invalid responses as rejected.

    Refetched responses are landed too; ``response_id`` and ``element_no`` identify the source of each row. Each body is
    parsed once, and each row is written exactly once. This stream and the batch job must not write to the same raw zone.
    """

    def land_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = answers.parsed_once(batch_df, answers.records(schemas.PAYLOAD))
        work_folder = (
            f"{checkpoint_folder(warehouse, _STREAM_NAME)}/landings/{batch_id}"
        )
        warehouse.raw.products.add_files_once(
            _flatten_products(parsed_df), f"{work_folder}/products"
        )
        warehouse.raw.rejected_responses.add_files_once(
            answers.failures(parsed_df), f"{work_folder}/rejected"
        )

    return [
        start(
            foreach_batch_writer(responses, land_batch), warehouse, _STREAM_NAME, every
        )
    ]


def landed_products(warehouse: Warehouse) -> DataFrame:
    """Read all product rows written by :func:`land_responses`, with their lineage and feed columns."""
    return warehouse.raw.products.read_as(_LANDED_SCHEMA)


def _flatten_products(parsed_df: DataFrame) -> DataFrame:
    timestamped_df = parsed_df.withColumn(
        "ingested_at", format_iso_timestamp(col("fetched_at"))
    )
    return flatten(
        answers.explode_records(
            timestamped_df, col("content"), keep=["response_id", "dt", "ingested_at"]
        )
    )
