"""As-of join of events to the dimension version valid at each event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, first, lit, posexplode, struct, when

from shelflife.functions.keys import all_of, is_key_not_null
from shelflife.operators.dimension import VERSION_ORDER
from shelflife.operators.intervals import (
    BLOCK_KEYS,
    explode_covering_blocks,
    explode_enclosing_blocks,
)
from shelflife.operators.ordered import OrderedGroups
from shelflife.operators.scd2 import is_valid_at
from shelflife.operators.skew import lookup_join, salt_hot_keys
from shelflife.session import materialize

_MAX_SCANNED_VERSIONS = 512


def join_as_of(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    *,
    event_id: str,
    event_time: str,
    columns: Sequence[str],
    scanned_versions: int = _MAX_SCANNED_VERSIONS,
) -> DataFrame:
    """Return one row per event with a ``version`` struct of ``valid_from``, ``scd_id`` and ``columns``.

    ``version`` is null for unknown keys and gaps in the history. If versions overlap, the latest to start is used.

    Keys with up to ``scanned_versions`` versions use a range join that compares each event with every version. Longer
    histories use a segment tree to avoid an O(events * versions) cost per key.
    """
    keys = list(keys)
    keyed_events = events.select(
        *keys,
        col(event_id).alias("_id"),
        col(event_time).alias("_at"),
        struct(*events.columns).alias("_event"),
    )
    versions = history.where(
        is_key_not_null(keys) & is_valid_at(col("valid_from"))
    ).select(
        *keys,
        "valid_from",
        "valid_to",
        struct(*VERSION_ORDER, *columns).alias("version"),
    )
    long_history_keys = (
        versions.groupBy(*keys)
        .count()
        .where(col("count") > scanned_versions)
        .select(*keys)
    )
    if long_history_keys.isEmpty():
        candidates = _scan_versions(keyed_events, versions, keys)
    else:
        key_flags = materialize(long_history_keys.withColumn("_long", lit(True)))
        has_long_history = col("_long").isNotNull()
        flagged_versions = lookup_join(versions, key_flags, keys, "left")
        scan_candidates = _scan_versions(
            keyed_events, flagged_versions.where(~has_long_history), keys
        )
        tree_candidates = _search_versions(
            lookup_join(keyed_events, key_flags, keys),
            flagged_versions.where(has_long_history),
            keys,
        )
        candidates = scan_candidates.unionByName(
            tree_candidates, allowMissingColumns=True
        )
    latest_matches = candidates.groupBy("_id").agg(
        first("_event", ignorenulls=True).alias("_event"),
        F.max("version").alias("version"),
    )
    return latest_matches.select("_event.*", "version")


def _scan_versions(
    events: DataFrame, versions: DataFrame, keys: list[str]
) -> DataFrame:
    events, versions, keys = salt_hot_keys(events, versions, keys)
    keys_match = all_of(col(f"probes.{key}") == col(f"versions.{key}") for key in keys)
    joined = events.alias("probes").join(
        versions.alias("versions"), keys_match & is_valid_at(col("_at")), "left"
    )
    return joined.select("_id", "_event", "version")


def _search_versions(
    events: DataFrame, versions: DataFrame, keys: list[str]
) -> DataFrame:
    """Return candidate versions for each event, at most one per segment tree level, including its as-of match.

    Each key's events are indexed in time order, so a version covers a range of indexes. The ranges are split into
    blocks, the latest version is kept per block, and each event is joined to the blocks that contain its index.
    """
    indexed_events, version_ranges = _number_events(events, versions, keys)
    max_event_count = indexed_events.agg(F.max("number") + 1).first()[0] or 1
    version_blocks = explode_covering_blocks(
        version_ranges.fillna({"end": max_event_count}), "first", "end"
    )
    latest_per_block = version_blocks.groupBy(*keys, *BLOCK_KEYS).agg(
        F.max("version").alias("version")
    )
    event_blocks = explode_enclosing_blocks(
        indexed_events, "number", levels=max_event_count.bit_length()
    )
    return event_blocks.join(latest_per_block, [*keys, *BLOCK_KEYS]).select(
        "_id", "version"
    )


def _number_events(
    events: DataFrame, versions: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return events with a zero-based ``number`` per key, and versions with the range ``[first, end)`` they cover."""
    intervals = versions.groupBy(*keys, "valid_from", "valid_to").agg(
        F.max("version").alias("version")
    )
    bounds = intervals.select(
        *keys,
        "version",
        posexplode(array("valid_from", "valid_to")).alias("_side", "_at"),
    )
    timeline = events.select(*keys, "_id", "_at").unionByName(
        bounds, allowMissingColumns=True
    )
    timeline = timeline.where(col("_at").isNotNull()).withColumns(
        {"_is_event": col("version").isNull(), "_version_id": col("version.scd_id")}
    )
    ordered_timeline = OrderedGroups.of(
        materialize(timeline), keys, ["_at", "_is_event", "_id", "_version_id"]
    )
    running_counts = materialize(
        ordered_timeline.with_running_sum("_events", col("_is_event").cast("long")).rows
    )
    indexed_events = running_counts.where("_is_event").select(
        *keys, "_id", (col("_events") - 1).alias("number")
    )
    version_ranges = (
        running_counts.where(~col("_is_event"))
        .groupBy(*keys, "version")
        .agg(
            F.min("_events").alias("first"),
            F.max(when(col("_side") == 1, col("_events"))).alias("end"),
        )
    )
    return indexed_events, version_ranges
