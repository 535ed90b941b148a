"""Operators that list, compare, validate and repair each key's versions in an SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_join, col, explode, lit, struct, when
from pyspark.sql.types import NumericType

from shelflife.functions.keys import is_distinct_from, is_key_not_null
from shelflife.operators.dimension import VERSION_ORDER, Dimension
from shelflife.operators.ordered import OrderedGroups
from shelflife.operators.projection import lookup
from shelflife.operators.scd2 import as_of


def group_versions_by_key(
    history: DataFrame, dimension: Dimension, columns: Sequence[str]
) -> OrderedGroups:
    """Group versions by key, oldest first, keeping ``columns`` plus the key and sort columns. Null keys are dropped."""
    required_columns = dict.fromkeys([*columns, *dimension.keys, *VERSION_ORDER])
    return OrderedGroups.of(
        history.where(is_key_not_null(dimension.keys)).select(*required_columns),
        dimension.keys,
        VERSION_ORDER,
    )


def get_versions_for_key(
    history: DataFrame, dimension: Dimension, key: Mapping[str, object]
) -> DataFrame:
    """Return the versions of ``key``, oldest first and numbered from 1 in ``version_no``."""
    versions = group_versions_by_key(lookup(history, key), dimension, history.columns)
    return versions.with_row_number("version_no").rows.orderBy("version_no")


def change_log(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per version and changed tracked column, with the previous and new values."""
    versions = group_versions_by_key(history, dimension, dimension.tracked)
    with_previous_df = versions.with_previous(
        "_before", dimension.tracked_values()
    ).rows
    null_string = lit(None).cast("string")
    null_double = lit(None).cast("double")
    change_exprs = []
    for name in dimension.tracked:
        old, new = col("_before")[name], col(name)
        is_numeric = isinstance(history.schema[name].dataType, NumericType)
        change = struct(
            lit(name).alias("column_name"),
            (null_string if is_numeric else old.cast("string")).alias("old_text"),
            (null_string if is_numeric else new.cast("string")).alias("new_text"),
            (old.cast("double") if is_numeric else null_double).alias("old_number"),
            (new.cast("double") if is_numeric else null_double).alias("new_number"),
        )
        change_exprs.append(when(is_distinct_from(old, new), change))
    exploded_df = with_previous_df.where(col("_before").isNotNull()).withColumn(
        "_change", explode(array(*change_exprs))
    )
    return exploded_df.where(col("_change").isNotNull()).select(
        "scd_id",
        "_change.column_name",
        *dimension.keys,
        col("valid_from").alias("changed_at"),
        *(
            f"_change.{name}"
            for name in ("old_text", "new_text", "old_number", "new_number")
        ),
    )


def with_revision_status(
    before_df: DataFrame, after_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add a ``revision`` column to ``after_df``: ``added``, ``altered`` or ``kept`` relative to ``before_df``.

    Both inputs are snapshots of the same history and must be unique by key and ``valid_from``.
    """
    join_keys = [*dimension.keys, "valid_from"]
    current_values = struct(*dimension.attributes, "valid_to")
    previous_values = col("_before")
    revision = (
        when(previous_values.isNull(), "added")
        .when(is_distinct_from(previous_values, current_values), "altered")
        .otherwise("kept")
    )
    joined_df = after_df.join(
        before_df.select(*join_keys, current_values.alias("_before")), join_keys, "left"
    )
    return joined_df.select(*after_df.columns, revision.alias("revision"))


def net_changes(
    history: DataFrame,
    dimension: Dimension,
    start: datetime | date,
    end: datetime | date,
) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` between ``start`` and ``end``, with their version at each.

    ``changed_columns`` lists the tracked columns that differ. Changes reverted within the interval are not reported.
    """
    versions_df = history.select(
        *dimension.keys, *VERSION_ORDER, "valid_to", *dimension.tracked
    )
    old_df, new_df = (
        as_of(versions_df, dimension, timestamp).select(
            *dimension.keys, struct("scd_id", *dimension.tracked).alias(alias)
        )
        for alias, timestamp in (("_old", start), ("_new", end))
    )
    before, after = col("_old"), col("_new")
    changed_columns = array(
        *(
            when(is_distinct_from(before[name], after[name]), name)
            for name in dimension.tracked
        )
    )
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(
            is_distinct_from(before.dropFields("scd_id"), after.dropFields("scd_id")),
            "changed",
        )
    )
    changes_df = old_df.join(new_df, list(dimension.keys), "full").withColumn(
        "change_type", change_type
    )
    return changes_df.dropna(subset="change_type").select(
        *dimension.keys,
        "change_type",
        before["scd_id"].alias("old_scd_id"),
        after["scd_id"].alias("new_scd_id"),
        when(col("change_type") == "changed", array_join(changed_columns, ",")).alias(
            "changed_columns"
        ),
    )


def defects(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per version and violated SCD Type 2 integrity rule. A valid history returns no rows."""
    tracked_values = dimension.tracked_values()
    valid_to = col("valid_to")
    next_start = col("_next_start")
    rules = {
        "empty_interval": valid_to <= col("valid_from"),
        "extra_open": valid_to.isNull() & next_start.isNotNull(),
        "overlap": valid_to > next_start,
        "gap": valid_to < next_start,
        "last_closed": valid_to.isNotNull() & next_start.isNull(),
        "no_change": col("_before").eqNullSafe(tracked_values),
    }
    versions = group_versions_by_key(
        history, dimension, [*dimension.tracked, "valid_to"]
    )
    with_adjacent_df = (
        versions.with_previous("_before", tracked_values)
        .with_next("_next_start", col("valid_from"))
        .rows
    )
    violated_rule = explode(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    columns = ("scd_id", "defect", *dimension.keys, "valid_from")
    violations_df = with_adjacent_df.withColumn("defect", violated_rule).where(
        col("defect").isNotNull()
    )
    null_key_df = history.where(~is_key_not_null(dimension.keys)).withColumn(
        "defect", lit("null_key")
    )
    return violations_df.select(*columns).union(null_key_df.select(*columns))


def repair_versions(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return ``history`` without :func:`defects`, preserving start times and values and recomputing end times.

    Of versions with the same ``valid_from``, the last is kept. Unchanged versions are merged into the previous one.
    """
    tracked_values = dimension.tracked_values()
    valid_from = col("valid_from")
    repaired = (
        group_versions_by_key(history, dimension, history.columns)
        .with_next("_next_start", valid_from)
        .where(is_distinct_from(col("_next_start"), valid_from))
        .with_previous("_before", tracked_values)
        .where(is_distinct_from(col("_before"), tracked_values))
        .with_next("valid_to", valid_from)
    )
    return repaired.rows.select(*history.columns)
