"""Fetch a DataFrame of URLs in parallel on the executors."""

from __future__ import annotations

import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TIMEOUT_SECONDS = 30.0

_RESPONSE_FIELDS = [
    StructField("fetched_at", TimestampNTZType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
]
_RESPONSE_ARROW_TYPES = [pa.timestamp("us"), pa.int32(), pa.string()]
_MAX_BODIES_IN_MEMORY = 256

# Pickle this module by value so executors do not need the package installed. It imports no other shelflife module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def create_url_df(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    """Create an input DataFrame for :func:`fetch` from a list of URLs."""
    return spark.createDataFrame(pa.table({"url": pa.array(urls, pa.string())}))


def fetch(
    url_df: DataFrame,
    *,
    tasks: int | None = None,
    connections_per_task: int = 4,
    timeout: float = TIMEOUT_SECONDS,
    build_opener: Callable[
        [], urllib.request.OpenerDirector
    ] = urllib.request.build_opener,
) -> DataFrame:
    """GET the ``url`` of every row, without retries, and add ``fetched_at``, ``http_status`` and ``body``.

    A timeout or connection error gives a null status, and a body that cannot be decoded gives a null body; neither
    fails the job. At most ``tasks * connections_per_task`` requests are in flight. ``build_opener`` is called once per
    task; use it to configure proxies, authentication and other URL schemes.

    Every action on the result repeats the requests, so materialize it before reusing it.
    """
    tasks = tasks or url_df.sparkSession.sparkContext.defaultParallelism
    fetch_fn = partial(
        _fetch_batches,
        connections=connections_per_task,
        timeout=timeout,
        build_opener=build_opener,
    )
    return url_df.repartition(tasks).mapInArrow(
        fetch_fn, StructType([*url_df.schema, *_RESPONSE_FIELDS])
    )


def _fetch_batches(
    batches: Iterator[pa.RecordBatch],
    connections: int,
    timeout: float,
    build_opener: Callable[[], urllib.request.OpenerDirector],
) -> Iterator[pa.RecordBatch]:
    fetch_url = partial(_get, build_opener(), timeout)
    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            for start in range(0, batch.num_rows, _MAX_BODIES_IN_MEMORY):
                chunk = batch.slice(start, _MAX_BODIES_IN_MEMORY)
                response_columns = zip(
                    *pool.map(fetch_url, chunk.column("url").to_pylist())
                )
                for field, arrow_type, values in zip(
                    _RESPONSE_FIELDS, _RESPONSE_ARROW_TYPES, response_columns
                ):
                    chunk = chunk.append_column(
                        field.name, pa.array(values, arrow_type)
                    )
                yield chunk


def _get(
    opener: urllib.request.OpenerDirector, timeout: float, url: str | None
) -> tuple[datetime, int | None, str | None]:
    started_at = datetime.now(UTC).replace(tzinfo=None)
    try:
        try:
            response = opener.open(url or "", timeout=timeout)
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            # Schemes without status codes, such as file:, raise on failure, so a missing status means success.
            status = response.status or 200
            body = response.read()
            charset = response.headers.get_content_charset("utf-8")
    except (OSError, HTTPException, ValueError):
        return started_at, None, None
    try:
        return started_at, status, body.decode(charset)
    except (UnicodeDecodeError, LookupError):
        return started_at, status, None
