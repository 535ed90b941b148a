"""Bounded sampling for model training. Samples depend only on row values, not on row order or partitioning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftrightunsigned, xxhash64

from shelflife.operators.dedup import deduplicate_by_key
from shelflife.session import materialize

DRAW_COLUMN = "draw"
_SAMPLE_FILES = 8


def uniform_draw(key: str) -> Column:
    """Hash ``key`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit("sample"), key), 11) / 2.0**53


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, stratum: str | None = None
) -> DataFrame:
    """Return a materialized sample of at most ``max_rows`` rows with distinct keys, plus a ``draw`` column for ordering.

    Each ``stratum`` value gets an equal quota, or contributes all its rows if it has fewer. Rows are filtered by a hash
    of ``key`` before the shuffle, so only about ``max_rows`` rows are shuffled.
    """
    columns = df.columns
    uniform_value = uniform_draw(key)
    if stratum is None:
        draw, quota = uniform_value * df.count(), max_rows
    else:
        counts_df = materialize(
            df.groupBy(stratum).agg(count("*").alias("stratum_rows"))
        )
        df = df.join(counts_df, stratum)
        draw = uniform_value * col("stratum_rows")
        quota = max_rows / max(counts_df.count(), 1)
    sample_df = df.select(*columns, draw.alias(DRAW_COLUMN)).where(
        col(DRAW_COLUMN) < quota
    )
    return limit_sample(
        materialize(
            deduplicate_by_key(sample_df, [DRAW_COLUMN], columns).repartition(
                _SAMPLE_FILES
            )
        ),
        max_rows,
    )


def limit_sample(sample_df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest ``draw`` values.

    Filters by a threshold because a limit on the sorted rows would move them all to a single task or, if Spark pushes
    a Python UDF below the limit, return whichever rows arrive first.
    """
    max_draw = (
        sample_df.select(DRAW_COLUMN)
        .orderBy(DRAW_COLUMN)
        .limit(max_rows)
        .agg(F.max(DRAW_COLUMN))
        .first()[0]
    )
    return sample_df.where(col(DRAW_COLUMN) <= lit(max_draw))


def collect_sample(sample_df: DataFrame) -> pa.Table:
    """Collect a :func:`bounded_sample`, or a row-wise transformation of one, as an Arrow table sorted by ``draw``."""
    return sample_df.toArrow().sort_by(DRAW_COLUMN)


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy matrix with ``width`` columns."""
    return (
        pa.chunked_array(list_array)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, width)
    )
