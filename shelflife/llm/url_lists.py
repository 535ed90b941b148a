"""Point-in-time URL filtering: each capture is classified by the list entries in effect when it was fetched.

A list is a change log of ``(pattern, action, effective_at, expires_at, reason)`` entries. A pattern is a domain with an
optional path, such as ``example.org/forum``, and also matches subdomains and subpaths. The action is ``block``,
``allow`` or ``remove``, and applies until it expires or is superseded by the pattern's next entry.

Uses only built-in DataFrame functions. Cost is linear in captures plus entries, even if both are skewed to one host.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    array_remove,
    btrim,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)

from shelflife.functions.keys import unique_column_name
from shelflife.operators.dedup import deduplicate_by_key
from shelflife.operators.ordered import OrderedGroups
from shelflife.operators.skew import lookup_join
from shelflife.session import materialize

#: In ascending priority, used to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
# Skips the scheme and user info, and captures the host (group 1) and the path (group 2).
_URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the ``[valid_from, valid_to)`` intervals during which each ``pattern`` was blocked or allowed.

    ``valid_to`` is null for open-ended intervals, and a pattern's intervals never overlap. Entries without a host, an
    effective date or a known action are ignored. Ties on timestamp go to the highest-priority action, then the latest
    expiry, then the reason that sorts last.
    """
    valid_entries = entries.select(
        _normalize_url(col("pattern")).alias("pattern"),
        "action",
        "reason",
        "expires_at",
        col("effective_at").alias("valid_from"),
        array_position(lit(list(ACTIONS)), col("action")).alias("strength"),
        col("expires_at").isNull().alias("lasting"),
    ).where(
        col("pattern").isNotNull()
        & col("valid_from").isNotNull()
        & (col("strength") > 0)
    )
    deduplicated = deduplicate_by_key(
        valid_entries,
        ["pattern", "valid_from"],
        ["strength", "lasting", "expires_at", "reason"],
    )
    ordered = OrderedGroups.of(materialize(deduplicated), ["pattern"], ["valid_from"])
    intervals = ordered.with_next("superseded_at", col("valid_from")).rows.select(
        "pattern",
        "valid_from",
        least("superseded_at", "expires_at").alias("valid_to"),
        "action",
        "reason",
    )
    return intervals.where(
        (col("action") != "remove") & _is_before_end(col("valid_from"), col("valid_to"))
    )


def classify_captures(
    captures: DataFrame, entries: DataFrame, url: str = "url", time: str = "fetched_at"
) -> DataFrame:
    """Add a ``verdict`` to each capture, with the ``pattern``, ``reason`` and validity interval of the matched entry.

    The most specific entry in effect at ``time`` takes precedence: longest domain, then longest path. The verdict is
    that entry's action, ``unlisted`` if no entry matches, or ``undecidable`` if the capture has no host or timestamp.
    Hosts are compared case-insensitively. Paths are compared by whole segments after percent-decoding and resolving
    ``.`` and ``..``. Scheme, user info, port, query and fragment are ignored. Duplicate rows are preserved. All columns
    of ``captures`` are shuffled once, so prune unneeded columns first.
    """
    visit_col = unique_column_name(captures, "visit")
    keyed = captures.withColumn(
        visit_col,
        struct(_normalize_url(col(url)).alias("address"), col(time).alias("at")),
    )
    is_decidable = (
        col(visit_col)["address"].isNotNull() & col(visit_col)["at"].isNotNull()
    )
    intervals = materialize(build_validity_intervals(entries))
    candidates = _match_listed_patterns(
        keyed.where(is_decidable).select(f"{visit_col}.*"), intervals
    )
    matches_by_visit = _join_intervals_as_of(candidates, intervals).groupBy(
        struct("address", "at").alias(visit_col)
    )
    entry_col = unique_column_name(captures, "entry")
    best_matches = materialize(
        matches_by_visit.agg(
            F.max(struct("labels", "segments", "pattern", "interval.*")).alias(
                entry_col
            )
        )
    )
    verdict = when(
        is_decidable, coalesce(col(entry_col)["action"], lit("unlisted"))
    ).otherwise("undecidable")
    details = {
        name: col(entry_col)[name]
        for name in ("pattern", "reason", "valid_from", "valid_to")
    }
    return (
        lookup_join(keyed, best_matches, [visit_col], "left")
        .withColumns({"verdict": verdict} | details)
        .drop(visit_col, entry_col)
    )


def _normalize_url(url: Column) -> Column:
    """Return the URL in canonical ``host/segment/...`` form, or null if it has no host."""
    # Browsers and crawlers treat a backslash as a slash.
    url = replace(url, lit("\\"), lit("/"))
    host = btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("."))
    return when(
        host != "",
        concat(
            host, _normalize_path(_percent_decode(regexp_extract(url, _URL_PATTERN, 2)))
        ),
    )


def _percent_decode(path: Column) -> Column:
    """Percent-decode a path, preserving ``+`` and any ``%`` that does not start a valid escape.

    Both are escaped first because Spark's ``url_decode`` expects form encoding.
    """
    return url_decode(
        replace(
            regexp_replace(path, "%(?![0-9A-Fa-f]{2})", "%25"), lit("+"), lit("%2B")
        )
    )


def _normalize_path(path: Column) -> Column:
    """Normalize a path to ``/segment/...`` as a server would: drop empty and ``.`` segments and resolve ``..``."""

    def join_segments(segments: Column) -> Column:
        resolved = when(
            array_contains(segments, ".."), _resolve_parent_segments(segments)
        ).otherwise(segments)
        return concat_ws("/", lit(""), resolved)

    return _evaluate_once(
        array_remove(array_remove(split(path, "/"), ""), "."), join_segments
    )


def _resolve_parent_segments(segments: Column) -> Column:
    """Return the path segments that remain after resolving every ``..``.

    Each segment is a step between two directory levels, and a name is kept if it is the last step between those levels.
    Sorting finds these without rebuilding the path at every step, which would take minutes for a crawler trap URL.
    """
    steps = transform(
        segments, lambda name, pos: struct(pos.alias("place"), name.alias("name"))
    )

    def assign_levels(
        is_up: bool, level_fn: Callable[[Column, Column], Column]
    ) -> Column:
        same_direction = F.filter(steps, lambda step: (step["name"] == "..") == is_up)
        return transform(
            same_direction,
            lambda step, n: struct(
                level_fn(step["place"], n).alias("level"), step.alias("step")
            ),
        )

    def keep_last_per_level(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda step, n: ~step["level"].eqNullSafe(get(ordered, n + 1)["level"]),
        )

    # Step n in one direction is preceded by n steps in that direction and pos - n steps in the opposite direction.
    down_steps = assign_levels(False, lambda pos, n: 2 * n - pos + 1)
    up_steps = assign_levels(True, lambda pos, n: pos - 2 * n)
    return array_remove(
        _evaluate_once(sort_array(concat(down_steps, up_steps)), keep_last_per_level)[
            "step"
        ]["name"],
        "..",
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def _host_and_path_depths(address: Column) -> tuple[Column, Column]:
    """Return the number of host labels and the number of path segments."""
    return regexp_count(substring_index(address, "/", 1), lit(r"\.")) + 1, regexp_count(
        address, lit("/")
    )


def _match_listed_patterns(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per distinct visit and pattern matching its address, regardless of when the pattern was listed."""
    patterns = materialize(intervals.select("pattern").distinct())
    # Only depths that occur in some pattern can match. A list of n characters has at most about sqrt(2 n) such depths.
    pattern_depths = patterns.agg(
        *map(collect_set, _host_and_path_depths(col("pattern")))
    ).first()
    host_depths, path_depths = (
        array_intersect(sequence(lit(0), depth), lit(listed_depths).cast("array<int>"))
        for depth, listed_depths in zip(
            _host_and_path_depths(col("address")), pattern_depths, strict=True
        )
    )
    host = substring_index("address", "/", 1)
    domain = call_function("substring_index", host, lit("."), -col("labels"))
    url_prefix = call_function(
        "substring_index", col("address"), lit("/"), col("segments") + 1
    )
    candidates = (
        materialize(visits.distinct())
        .withColumn("labels", explode(host_depths))
        .withColumn("segments", explode(path_depths))
        .withColumn("pattern", concat(domain, substr(url_prefix, length(host) + 1)))
    )
    return materialize(lookup_join(candidates, patterns, ["pattern"]))


def _join_intervals_as_of(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join candidates to intervals, keeping those whose timestamp falls in an ``interval`` of their pattern.

    Candidates and interval starts are unioned and sorted by time, and the latest start is forward-filled onto each
    candidate. The timeline is split into evenly sized slices, so a hot pattern can span multiple tasks.
    """
    interval = struct("valid_from", "valid_to", "action", "reason")
    starts = intervals.select(
        "pattern", col("valid_from").alias("at"), interval.alias("started")
    )
    events = candidates.unionByName(starts, allowMissingColumns=True)
    # Interval starts have a null address, so they sort before candidates with the same timestamp.
    timeline = OrderedGroups.sliced(events, ["pattern"], ["at", "address"])
    forward_filled = timeline.with_running_max("interval", col("started")).rows
    is_in_interval = col("interval").isNotNull() & _is_before_end(
        col("at"), col("interval.valid_to")
    )
    return forward_filled.where(col("address").isNotNull() & is_in_interval)


def _is_before_end(timestamp: Column, end: Column) -> Column:
    return end.isNull() | (timestamp < end)
