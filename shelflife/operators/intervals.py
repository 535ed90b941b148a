"""Decomposition of integer ranges into aligned blocks (segment tree nodes).

Block ``(level, block)`` contains the ``2**level`` integers starting at ``block * 2**level``. A range of length n is the
disjoint union of at most ``2 * log2(n)`` blocks, and each integer belongs to one block per level. This turns a
point-in-range lookup into an equi-join or aggregation without exploding ranges into one row per integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    lit,
    sequence,
    when,
)

BLOCK_KEYS = ("level", "block")


def explode_covering_blocks(
    ranges: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Explode each half-open range ``[start_col, end_col)`` into one row per covering block."""
    length = col(end_col) - col(start_col)
    start_block = _block_index(col(start_col) - 1) + 1
    end_block = _block_index(col(end_col))
    # Sibling blocks within the range merge into their parent, leaving at most one unpaired block at each end.
    unpaired_blocks = array(
        when(start_block % 2 != 0, start_block), when(end_block % 2 != 0, end_block - 1)
    )
    return (
        ranges.where(length > 0)
        .withColumn("level", explode(sequence(lit(0), F.length(F.bin(length)) - 1)))
        .where(start_block < end_block)
        .withColumn("block", explode(unpaired_blocks))
        .where(col("block").isNotNull())
    )


def explode_enclosing_blocks(
    points: DataFrame, point_col: str, levels: int
) -> DataFrame:
    """Explode each row into one row per block containing ``point_col``, for the lowest ``levels`` tree levels."""
    points_by_level = points.withColumn(
        "level", explode(sequence(lit(0), lit(levels - 1)))
    )
    return points_by_level.withColumn("block", _block_index(col(point_col)))


def numbers_in_block() -> Column:
    """Return an array of the integers in each row's block."""
    start, end = (
        call_function("shiftleft", col("block") + offset, col("level"))
        for offset in (0, 1)
    )
    return sequence(start, end - 1)


def _block_index(point: Column) -> Column:
    return call_function("shiftright", point, col("level"))
