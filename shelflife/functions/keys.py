"""Helpers for column names, row keys and null-safe comparisons."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, md5


def quoted(name: str) -> str:
    """Quote ``name`` as a single identifier, even if it contains dots, as in ``rating.rate``."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def is_key_not_null(keys: Sequence[str]) -> Column:
    """Return whether all key columns are non-null."""
    return all_of(col(key).isNotNull() for key in keys)


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for exact, null-safe inequality. Structs are compared field by field in the same way."""
    return ~left.eqNullSafe(right)


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Sequence[str]
) -> Column:
    """Build a null-safe join condition on ``join_keys`` between two aliased DataFrames."""
    return all_of(
        col(f"{left_alias}.{name}").eqNullSafe(col(f"{right_alias}.{name}"))
        for name in join_keys
    )


def version_id(keys: Sequence[str], valid_from: Column) -> Column:
    """Return the MD5 hash of a string like ``7|2026-01-01 00:00:00``. Fractional seconds appear only if nonzero."""
    return md5(
        concat_ws(
            "|", *(col(key).cast("string") for key in keys), valid_from.cast("string")
        )
    )


def partition_key(dataset: str, day: Column) -> Column:
    """Return a day's partition path relative to the raw root, such as ``products/dt=2026-02-01``."""
    return concat(lit(f"{dataset}/dt="), day.cast("date").cast("string"))
