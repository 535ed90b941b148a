"""Readers for the input datasets in a data directory, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflife import schemas
from shelflife.sources.files import glob_escape

DATASET_SCHEMAS = {
    "api_responses": schemas.RESPONSE,
    "api_products": schemas.PAYLOAD,
    "raw_products": schemas.FEED,
    "raw_products_text": schemas.TEXT_FEED,
    "stg_products": schemas.STAGING,
    "product_history": schemas.HISTORY,
    "price_daily_agg": schemas.DAILY_PRICES,
    "price_edits": schemas.PRICE_EDIT,
    "job_runs": schemas.JOB_RUN,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset using its schema from :data:`DATASET_SCHEMAS`."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        f"{glob_escape(str(data_dir))}/{name}.parquet"
    )


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a dataset's existing and new files as a stream."""
    reader = spark.readStream.schema(DATASET_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a plain path to a single file, but a glob works for both files and directories.
    return reader.parquet(f"{glob_escape(str(data_dir))}/{{{name}.parquet}}")
