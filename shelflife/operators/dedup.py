"""Deterministic deduplication by key, independent of input order.

Rows are compared column by column, with nulls lowest and strings ordered by code point. Hot keys are reduced map-side
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc_nulls_last,
    lead,
    lit,
    struct,
)

from shelflife.operators.skew import hot_keys


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key. The order should have no ties. Null keys form a group too."""
    # Spark plans a filter on the row number as a partial limit before the shuffle and a final one after it.
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_by))
    )
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def deduplicate_by_key_and_time(
    df: DataFrame, keys: Sequence[str], time_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Apply :func:`deduplicate_by_key` per key and ``time_col``, ahead of a time-ordered window over each key.

    Repartitioning by key lets both steps share one shuffle. If any key is hot, the rows are shuffled by key and time
    first, which reduces every key to a size that fits in one task.
    """
    return deduplicate_by_key(
        df.repartition(*keys) if hot_keys(df, keys) is None else df,
        [*keys, time_col],
        order_by,
    )


def deduplicate_with_counts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's highest ``order_by`` tuple, row count (``copies``) and distinct tuple count (``variants``)."""
    df = df.select(*keys, *order_by)
    is_hot = hot_keys(df, keys)
    if is_hot is None:
        return _count_with_window(df, keys, order_by)
    return _count_with_window(df.where(~is_hot), keys, order_by).union(
        _count_with_aggregation(df.where(is_hot), keys, order_by)
    )


def _count_with_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Derive both counts from the ranks of each key's last row. Uses one shuffle, which sends each key to one task."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = df.withColumns(
        {
            "copies": F.row_number().over(window).cast("long"),
            "variants": dense_rank().over(window).cast("long"),
            "_is_last": lead(lit(False), default=True).over(window),
        }
    )
    return ranked.where("_is_last").drop("_is_last")


def _count_with_aggregation(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Count rows and variants for keys of any size, using two shuffles with partial aggregation before each."""
    variant_counts = df.groupBy(*keys, *order_by).agg(count("*").alias("copies"))
    deduplicated = variant_counts.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("_kept"),
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
    )
    return deduplicated.select(*keys, "_kept.*", "copies", "variants")
