"""Apply vectorised Python functions to a text column in cache-sized slices.

Intermediate arrays use dozens of bytes per character, so a very long text gets its own slice, which operators process
in chunks. A task therefore needs little more memory than its longest text, regardless of partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelflife.session import ship_package

CHUNK_CHARS = 1 << 18
_SLICE_BYTES = CHUNK_CHARS
_SLICE_ROWS = 256


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, limited by bytes and row count. An oversized text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        max_end = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + _SLICE_BYTES,
                "right",
            )
        )
        end = min(max(max_end, start + 1), start + _SLICE_ROWS)
        yield slice(start, end)
        start = end


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.Array) -> list[str]:
    """Decode each text, treating null as empty. Spark allows malformed UTF-8, which is replaced with U+FFFD here."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def iter_text_chunks(texts: pa.Array, overlap: int = 0) -> Iterator[list[str]]:
    """Yield a slice's strings as one list, or as consecutive chunks if the slice is a single oversized text."""
    strings = to_strings(texts)
    if len(strings) != 1 or len(text := strings[0]) <= CHUNK_CHARS:
        yield strings
        return
    num_chunks = -(-len(text) // CHUNK_CHARS)
    for start, end in pairwise(
        len(text) * i // num_chunks for i in range(num_chunks + 1)
    ):
        yield [text[start : end + overlap]]


def map_text_batches(
    df: DataFrame, text_col: str, func: Callable[[pa.Array], Sequence], schema_ddl: str
) -> Column:
    """Build a struct column matching ``schema_ddl``. ``func`` maps a slice of texts to one array per field."""
    ship_package(df.sparkSession)
    result_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(result_type)

    @arrow_udf(result_type)
    def process_slices(texts: pa.Array) -> pa.Array:
        chunks = [
            _to_record_batch(func(texts[row_slice]), arrow_schema).to_struct_array()
            for row_slice in iter_slices(texts)
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    return process_slices(col(text_col).cast("string"))


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It yields batches with one array per ``schema_ddl`` field."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_batches, schema)


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's type as a DDL string, so that ids of any type can pass through Python."""
    return df.select(column).schema[0].dataType.simpleString()


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
