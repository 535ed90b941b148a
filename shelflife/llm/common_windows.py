"""Compute exact overlaps on text shared by many benchmark items, without a document-item cross join.

A document window's ``kind`` is a hash of the hot keys it matches. A document's ``profile`` is a hash of its ordered
window kinds. Documents with the same profile have the same overlaps, so these are computed once per profile.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelflife.llm.spaced_seeds import SpacedSeeds
from shelflife.operators.skew import lookup_join, salt_hot_keys
from shelflife.session import materialize


class CommonWindows:
    """Document windows and benchmark item windows that share a hot exact-match key."""

    def __init__(
        self, doc_keys: DataFrame, item_keys: DataFrame, seeds: SpacedSeeds
    ) -> None:
        per_window = doc_keys.groupBy(col("owner").alias("document"), "start", "end")
        windows = per_window.agg(array_sort(collect_set("seed")).alias("keys"))
        self._windows = materialize(windows.withColumn("kind", xxhash64("keys")))
        self._members = materialize(_members(self._windows, item_keys, seeds))
        self._holders = materialize(_holders(self._windows))
        self._shared = materialize(_shared(self._holders, self._members))

    def mark(self, matches: DataFrame) -> DataFrame:
        """Add an ``is_common`` column flagging the window pairs that this class already counts."""
        with_kinds = materialize(
            matches.join(
                self._windows.drop("keys"), ["document", "start", "end"], "left"
            )
        )
        join_keys = ["kind", "item_excerpt", "item_place"]
        item_windows = self._members.select(*join_keys, lit(True).alias("is_common"))
        return lookup_join(with_kinds, item_windows, join_keys, "left").fillna(
            {"is_common": False}
        )

    def overlaps(self, pairwise: DataFrame) -> DataFrame:
        """Merge the ``pairwise`` and common-window overlaps into one row per ``document`` and ``item``."""
        doc_profiles, shared, join_keys = salt_hot_keys(
            self._holders.drop("kinds"), self._shared, ["profile"]
        )
        return _aggregate_matches(
            pairwise.unionByName(
                _select_match_details(doc_profiles.join(shared, join_keys))
            )
        )

    def leading_overlaps(self, pairwise: DataFrame) -> DataFrame:
        """Return candidates for each document's largest overlap, with ``items`` summing to its matched item count."""
        doc_profiles = self._holders.drop("kinds")
        pairwise = materialize(pairwise)
        pairs = materialize(
            pairwise.select("document", "item").join(doc_profiles, "document")
        )
        common = _select_match_details(
            lookup_join(pairs, self._shared, ["profile", "item"])
        )
        merged = _aggregate_matches(
            pairwise.unionByName(common), (count("*") == 1).cast("long").alias("items")
        )
        top = F.min(
            struct(
                (-col("windows")).alias("order"),
                "item",
                "windows",
                "substitutions",
                "first",
                "last",
            )
        )
        per_profile = self._shared.groupBy("profile").agg(
            count("*").alias("items"), top.alias("top")
        )
        per_doc = lookup_join(
            doc_profiles,
            materialize(per_profile.select("profile", "items", "top.*")),
            ["profile"],
        )
        return merged.unionByName(_select_match_details(per_doc, "items"))


def _members(windows: DataFrame, item_keys: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the item windows that each ``kind`` matches.

    Substitutions are inferred from the number of shared keys: more keys means fewer substitutions. This overestimates
    when some shared keys are not hot, but those pairs are also verified word by word and the minimum is used.
    """
    kinds = (
        windows.select("kind", "keys")
        .distinct()
        .select("kind", explode("keys").alias("seed"))
    )
    item_keys, kinds, join_keys = salt_hot_keys(item_keys, kinds, ["seed"])
    key_counts = (
        item_keys.join(kinds, join_keys)
        .groupBy("kind", "owner", "excerpt", "place", "width")
        .count()
    )
    substitutions = when(col("width") < seeds.window, 0)
    for num_substitutions in range(seeds.substitutions + 1):
        min_shared_keys = comb(
            seeds.window - num_substitutions, seeds.substitutions - num_substitutions
        )
        substitutions = substitutions.when(
            col("count") >= min_shared_keys, num_substitutions
        )
    return key_counts.select(
        "kind",
        struct(col("owner").alias("item_id")).alias("item"),
        col("excerpt").alias("item_excerpt"),
        col("place").alias("item_place"),
        substitutions.alias("substitutions"),
    )


def _holders(windows: DataFrame) -> DataFrame:
    """Compute each document's ``profile``. Entries in ``kinds`` hold 1-based indices into ``starts`` and ``ends``."""
    by_document = Window.partitionBy("document")
    ranked = windows.select(
        "*",
        row_number().over(by_document.orderBy("start", "end")).alias("first"),
        row_number().over(by_document.orderBy("end", "start")).alias("last"),
    )
    per_doc = ranked.groupBy("document").agg(
        sort_array(collect_list(struct("first", "last", "kind"))).alias("kinds"),
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    return per_doc.withColumn("profile", xxhash64("kinds"))


def _shared(doc_profiles: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Aggregate matching windows by ``profile`` and ``item``."""
    profiles = (
        doc_profiles.select("profile", "kinds")
        .distinct()
        .select("profile", inline("kinds"))
    )
    item_windows, profiles, join_keys = salt_hot_keys(item_windows, profiles, ["kind"])
    per_item = item_windows.join(profiles, join_keys).groupBy("profile", "item")
    return per_item.agg(
        count("*").alias("windows"),
        F.min("substitutions").alias("substitutions"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def _select_match_details(matches: DataFrame, *extra_cols: str) -> DataFrame:
    start = element_at("starts", col("first"))
    end = element_at("ends", col("last"))
    details = ("windows", "substitutions", start.alias("start"), end.alias("end"))
    return matches.select("document", "item", *details, *extra_cols)


def _aggregate_matches(matches: DataFrame, *extra_aggs: Column) -> DataFrame:
    return matches.groupBy("document", "item").agg(
        F.sum("windows").alias("windows"),
        F.min("substitutions").alias("substitutions"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *extra_aggs,
    )
