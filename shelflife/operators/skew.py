"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which excludes joins to
an aggregated or deduplicated table. Joins on potentially hot keys are therefore salted instead.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelflife.functions.keys import quoted, unique_column_name

HOT_KEY_ROWS_SETTING = "spark.shelflife.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 10_000
_SAMPLES_PER_HOT_KEY = 25


def hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys of ``df``, or ``None`` if there are none.

    A key is hot if its row count exceeds both ``spark.shelflife.hotKeyRows`` and half the average rows per shuffle
    partition. Counts are estimated by sampling the key columns, so pass a scan or a materialized result rather than an
    expensive plan. The estimate affects only partitioning; misclassifying a key does not change results.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    max_hot_keys = 2 * spread(spark)
    key_hash = xxhash64(struct(*keys))
    key_counts = (
        df.select(key_hash.alias("key")).sample(fraction, seed=0).rollup("key").count()
    )
    # Fewer than ``max_hot_keys`` keys can each exceed ``1 / max_hot_keys`` of the rows, so the limit drops no hot key.
    top_counts = dict(
        key_counts.orderBy(desc("count")).limit(max_hot_keys + 1).collect()
    )
    threshold = max(fraction * min_rows, top_counts.pop(None, 0) / max_hot_keys)
    hot_hashes = sorted(key for key, count in top_counts.items() if count > threshold)
    return key_hash.isin(hot_hashes) if hot_hashes else None


def spread(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to spread hot keys across."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``df`` for an inner or left join, returning both sides and the join keys.

    Rows of ``lookup_df`` with a hot key are replicated once per shuffle partition, so there must be few of them.
    """
    is_hot = hot_keys(df, keys)
    if is_hot is None:
        return df, lookup_df, list(keys)
    salt_col = unique_column_name(df, "_salt")
    num_salts = when(is_hot, spread(df.sparkSession)).otherwise(1)
    hashable_cols = [
        quoted(name)
        for name, data_type in df.dtypes
        if not re.search("map<|variant", data_type)
    ]
    # Align the key types, because equal values of different types hash differently.
    lookup_df = lookup_df.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in keys}
    )
    # Hash in the partition ID to spread duplicate rows. Unlike a random salt, it is stable across task retries.
    return (
        df.withColumn(
            salt_col, pmod(F.hash(*hashable_cols, spark_partition_id()), num_salts)
        ),
        lookup_df.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))),
        [*keys, salt_col],
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key, salting hot keys. Supports ``inner`` and ``left`` joins."""
    df, lookup_df, salted_keys = salt_hot_keys(df, lookup_df, keys)
    return df.join(lookup_df, salted_keys, how).drop(*salted_keys[len(keys) :])
