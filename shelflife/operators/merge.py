"""``MERGE`` and ``UPDATE`` as DataFrame transformations.

Target rows with a null key bypass the joins: they can never match and would all be shuffled to one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from shelflife.functions.keys import is_key_not_null, quoted


class DuplicateKeyError(ValueError):
    """Raised when a batch has multiple rows for a key, making the merge ambiguous."""


def require_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise if ``batch`` has duplicate keys. Null keys are ignored because they never match."""
    duplicate = (
        batch.where(is_key_not_null(keys))
        .groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .where("_rows > 1")
        .first()
    )
    if duplicate:
        raise DuplicateKeyError(
            f"the batch has {duplicate['_rows']} rows for {({key: duplicate[key] for key in keys})}"
        )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    action_column: str | None = None,
    known_unique: bool = False,
    bucketed: bool = False,
) -> DataFrame:
    """Upsert ``batch`` into ``target``: replace matched rows in full, insert new rows and keep the rest.

    As in SQL, null keys never match. ``action_column`` labels each row as ``updated``, ``inserted`` or ``kept``.
    Duplicate batch keys are rejected eagerly; set ``known_unique`` to skip the check if already grouped by key.

    Only the batch keys are joined, so a small batch avoids shuffling the target. A target ``bucketed`` on the keys is
    not shuffled at any batch size. It uses a sort-merge join, since a broadcast join would mix buckets within tasks.
    """
    if not known_unique:
        require_unique_keys(batch, keys)
    keys = list(keys)
    columns = [quoted(name) for name in target.columns]
    batch_keys = batch.select(*keys).hint("merge") if bucketed else batch.select(*keys)
    unmatched = target.where(is_key_not_null(keys)).join(batch_keys, keys, "left_anti")
    unchanged = unmatched.select(*columns).union(target.where(~is_key_not_null(keys)))
    if action_column is None:
        return unchanged.union(batch.select(*columns))
    target_keys = (
        target.select(*keys).distinct().withColumn(action_column, lit("updated"))
    )
    incoming = batch.join(target_keys, keys, "left").fillna({action_column: "inserted"})
    return unchanged.withColumn(action_column, lit("kept")).union(
        incoming.select(*columns, action_column)
    )


def upsert_unless_older(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], timestamp: Column
) -> DataFrame:
    """Apply :func:`upsert`, keeping target rows with a later ``timestamp``. Both sides must have one row per key."""
    target_timestamps = target.where(is_key_not_null(keys)).select(
        *keys, timestamp.alias("_stored_at")
    )
    updates = batch.join(target_timestamps, list(keys), "left").where(
        coalesce(timestamp >= col("_stored_at"), lit(True))
    )
    return upsert(target, updates, keys, known_unique=True)


def update_where(
    df: DataFrame, condition: Column | str, assignments: Mapping[str, object]
) -> DataFrame:
    """Apply ``assignments`` to rows matching ``condition``. All expressions are evaluated on the original values."""
    predicate = expr(condition) if isinstance(condition, str) else condition
    if unknown_cols := set(assignments) - set(df.columns):
        raise ValueError(
            f"cannot assign to columns that do not exist: {sorted(unknown_cols)}"
        )
    return df.withColumns(
        {
            name: when(predicate, lit(value).cast(df.schema[name].dataType)).otherwise(
                col(quoted(name))
            )
            for name, value in assignments.items()
        }
    )


def update_from(df: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Copy the non-key columns of ``updates`` (one row per key) into matching rows, including null values."""
    update_cols = [name for name in updates.columns if name not in keys]
    new_values = updates.select(*keys, struct(*update_cols).alias("_new"))
    joined = df.where(is_key_not_null(keys)).join(new_values, list(keys), "left")
    updated = update_where(
        joined,
        col("_new").isNotNull(),
        {name: col("_new")[name] for name in update_cols},
    )
    return updated.select(*df.columns).union(df.where(~is_key_not_null(keys)))


def get_new_records(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row of ``batch`` for each key not already in ``target``, using null-safe equality.

    A single aggregation both deduplicates and replaces an anti join, and partial aggregation collapses duplicates
    before the shuffle. Non-key columns must be identical across all rows with the same key.
    """
    target_keys = target.select(*keys, lit(True).alias("_stored"))
    combined = batch.unionByName(target_keys, allowMissingColumns=True)
    grouped = combined.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in combined.columns if name not in keys)
    )
    return grouped.where(col("_stored").isNull()).select(*batch.columns)
