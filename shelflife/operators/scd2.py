"""Type-2 history: every change of a tracked attribute closes one version and opens the next.

A version holds from ``valid_from`` (inclusive) to ``valid_to`` (exclusive; null while it is open). Nothing is ever
deleted, and a key that is missing from a snapshot keeps its open version. Rows with a null key open no version.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, format_string, lit, raise_error, when

from shelflife.functions.clock import run_timestamp
from shelflife.functions.keys import is_distinct_from, is_key_not_null, version_id
from shelflife.operators.dedup import deduplicate_by_key
from shelflife.operators.dimension import VERSION_ORDER, Dimension
from shelflife.operators.skew import lookup_join


def open_versions(history: DataFrame) -> DataFrame:
    """The versions that have not been closed: one per key, unless the history is damaged."""
    return history.where(col("valid_to").isNull())


def is_valid_at(moment: Column) -> Column:
    """Whether a version holds at ``moment``."""
    return (col("valid_from") <= moment) & (
        col("valid_to").isNull() | (col("valid_to") > moment)
    )


def latest_versions(history: DataFrame, dimension: Dimension) -> DataFrame:
    """The last version of each key. Select the needed columns first: all of them are shuffled."""
    return deduplicate_by_key(
        history.where(is_key_not_null(dimension.keys)), dimension.keys, VERSION_ORDER
    )


def as_of(
    history: DataFrame, dimension: Dimension, moment: datetime | date
) -> DataFrame:
    """One version per key, as it was known at ``moment``. Where damage makes versions overlap, the later one wins."""
    return latest_versions(history.where(is_valid_at(run_timestamp(moment))), dimension)


def with_scd_metadata(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Complete rows that have their ``valid_from`` with ``scd_id`` and ``updated_at``."""
    opened = col("valid_from")
    return versions.withColumns(
        {"scd_id": version_id(dimension.keys, opened), "updated_at": opened}
    )


def initial_versions(
    source: DataFrame, dimension: Dimension, at: datetime | date | None = None
) -> DataFrame:
    """One open version for each row of ``source``."""
    validity = {
        "valid_from": run_timestamp(at),
        "valid_to": lit(None).cast("timestamp_ntz"),
    }
    return with_scd_metadata(
        source.where(is_key_not_null(dimension.keys)).withColumns(validity), dimension
    )


def open_state(history: DataFrame, dimension: Dimension) -> DataFrame:
    """What a snapshot compares with: the key, identity and tracked columns of each key's latest open version."""
    compared = open_versions(history).select(
        *dimension.keys, *VERSION_ORDER, *dimension.tracked
    )
    return latest_versions(compared, dimension)


def detect_changes(
    history: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """``source`` with ``change_type`` (``new``, ``changed`` or ``unchanged``), ``open_scd_id`` and ``open_since``."""
    current = open_state(history, dimension).select(
        *dimension.keys,
        col("scd_id").alias("open_scd_id"),
        col("valid_from").alias("open_since"),
        dimension.tracked_values().alias("_open"),
    )
    change_type = (
        when(col("_open").isNull(), "new")
        .when(is_distinct_from(col("_open"), dimension.tracked_values()), "changed")
        .otherwise("unchanged")
    )
    compared = source.where(is_key_not_null(dimension.keys)).join(
        current, list(dimension.keys), "left"
    )
    return compared.withColumn("change_type", change_type).drop("_open")


def validate_version_start(
    opens_at: Column, open_since: Column, dimension: Dimension
) -> Column:
    """``opens_at``, failing the job if that would give the open version an empty or reversed interval."""
    key = concat_ws(", ", *(col(name).cast("string") for name in dimension.keys))
    message = format_string(
        "key %s changes at %s, which is not after the start of its open version, %s",
        key,
        opens_at.cast("string"),
        open_since.cast("string"),
    )
    return when(open_since >= opens_at, raise_error(message)).otherwise(opens_at)


def changed_versions(
    history: DataFrame,
    source: DataFrame,
    dimension: Dimension,
    at: datetime | date | None = None,
) -> DataFrame:
    """The versions that a snapshot of ``source``, which has one row per key, opens."""
    changes = detect_changes(history, source, dimension).where(
        col("change_type") != "unchanged"
    )
    versions = initial_versions(changes, dimension, at)
    checked = validate_version_start(col("valid_from"), col("open_since"), dimension)
    return versions.withColumn("valid_from", checked).drop(
        "change_type", "open_scd_id", "open_since"
    )


def add_versions(
    history: DataFrame,
    versions: DataFrame,
    dimension: Dimension,
    bucketed: bool = False,
) -> DataFrame:
    """``history`` with ``versions`` added, and every open row of their keys closed where the first of them begins.

    Closed rows and rows without a key pass through without a shuffle. ``versions`` is used twice, so store it first. If
    it then turns out small, or ``history`` is ``bucketed`` on the keys, the open rows are not shuffled either.
    """
    keys = list(dimension.keys)
    can_close = col("valid_to").isNull() & is_key_not_null(keys)
    successors = versions.groupBy(*keys).agg(F.min("valid_from").alias("valid_to"))
    if bucketed:
        # A broadcast would mix the buckets, and every task would write a file to each.
        successors = successors.hint("merge")
    reviewed = lookup_join(
        history.where(can_close).drop("valid_to"), successors, keys, "left"
    )
    return (
        history.where(~can_close)
        .unionByName(reviewed)
        .unionByName(versions.select(*history.columns))
    )


def apply_snapshot(
    history: DataFrame,
    source: DataFrame,
    dimension: Dimension,
    at: datetime | date | None = None,
) -> DataFrame:
    """The history after a snapshot of ``source``. A second snapshot of the same rows changes nothing."""
    return add_versions(
        history, changed_versions(history, source, dimension, at), dimension
    )
