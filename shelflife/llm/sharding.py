"""Shard assignment using hierarchical weighted rendezvous hashing.

Each row is routed from the root through a region and a rack to a shard. At each level, every child gets an
exponentially distributed score, derived from a hash of the row key and the child's name and divided by its weight. The
child with the lowest score is selected, as in the straw buckets of Weil et al., "CRUSH" (2006). A child's score is
independent of its siblings, so a weight change only moves rows into or out of the reweighted subtrees.

A tree can also contain offline shards, either planned or drained. A row routed to an offline shard is retried: the
failed region adds a new sample to its score while the other regions keep theirs. This keeps assignment probabilities
exactly proportional to the online weights, and bringing a shard online only moves rows into that shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from shelflife.llm.characters import GOLDEN_RATIO_64
from shelflife.operators.ordered import OrderedGroups
from shelflife.session import materialize, ship_package


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Rack and region weights are the sum of their shard weights, including offline shards."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    online: bool = True


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard hierarchy. The order of ``shards`` does not affect placement."""

    shards: Sequence[Shard]

    def __post_init__(self) -> None:
        if not any(shard.online for shard in self.shards):
            raise ValueError("at least one shard must be online")
        if not all(0 < shard.weight < math.inf for shard in self.shards):
            raise ValueError(
                "weights must be positive; take a shard offline to empty it"
            )
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must differ")

    @classmethod
    def regular(
        cls, num_shards: int, shards_per_rack: int = 5, racks_per_region: int = 4
    ) -> ShardTree:
        """Fill racks and regions in order with ``num_shards`` equal-weight shards, padding the last region with offline ones."""
        shards_per_region = shards_per_rack * racks_per_region

        def make_shard(number: int) -> Shard:
            region = f"region{number // shards_per_region}"
            rack = f"rack{number // shards_per_rack}"
            return Shard(number, region, rack, online=number < num_shards)

        return cls(
            [
                make_shard(number)
                for number in range(
                    math.ceil(num_shards / shards_per_region) * shards_per_region
                )
            ]
        )

    def place(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard number for each 64-bit hash."""
        regions = _group_by_level(self.shards, "region")
        scores = _rendezvous_scores(hashes, regions)
        retry_salts = np.zeros(scores.shape, np.uint64)
        online_shards = [shard.number for shard in self.shards if shard.online]
        shard_numbers = np.empty(len(hashes), np.int32)
        pending = np.arange(len(hashes))
        while len(pending):
            selected_regions = scores[:, pending].argmin(axis=0)
            for index, (name, shards) in enumerate(regions.items()):
                rows = pending[selected_regions == index]
                shard_numbers[rows] = _select_shards(
                    hashes[rows] + retry_salts[index, rows], shards, ("rack", "number")
                )
                retry_salts[index, rows] += np.uint64(GOLDEN_RATIO_64)
                scores[index, rows] += _rendezvous_scores(
                    hashes[rows] + retry_salts[index, rows], {name: shards}
                )[0]
            pending = pending[~np.isin(shard_numbers[pending], online_shards)]
        return shard_numbers


def assign_shards(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", into: str = "shard"
) -> DataFrame:
    """Add a shard number column without a shuffle. Rows with the same ``key``, including null, map to the same shard."""
    ship_package(df.sparkSession)

    @arrow_udf("int")
    def hash_to_shard(hashes: pa.Array) -> pa.Array:
        return pa.array(tree.place(hashes.to_numpy().view(np.uint64)))

    return df.withColumn(into, hash_to_shard(_key_hash(key)))


def assign_slots(
    sharded_df: DataFrame, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``slot``, a contiguous zero-based index within each ``shard``, ordered by a hash of ``key`` and ``ties``.

    Rows with equal values in those columns get consecutive slots. The ordering is split into even slices, each offset
    by the row count of the preceding slices, so no single task has to number a whole shard or all duplicates of a row.
    Rows are materialized and shuffled, so keep the input narrow.
    """
    sort_key = struct(
        xxhash64(lit("slot"), key, *ties), key, *ties, monotonically_increasing_id()
    )
    nested_df = materialize(
        sharded_df.select("shard", sort_key.alias("order"), struct("*").alias("row"))
    )
    numbered_df = (
        OrderedGroups.sliced(nested_df, ["shard"], ["order"])
        .with_row_number("number")
        .rows
    )
    return numbered_df.select(
        col("row").withField("slot", col("number") - 1).alias("row")
    ).select("row.*")


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Write ``df`` as Parquet under ``path/shard=<number>``. ``path`` must not exist. Large shards span multiple files."""
    assign_shards(df, tree, key).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _key_hash(key: str) -> Column:
    """Hash the key as a string so that widening its type does not change shard assignments."""
    return xxhash64(col(key).cast("string"))


def _group_by_level(shards: Sequence[Shard], level: str) -> dict[str, list[Shard]]:
    """Group shards into subtrees at ``level``, keyed by node names that are unique across the tree."""
    node_key = attrgetter("region", level)
    return {
        f"{level}:{path}": list(members)
        for path, members in groupby(sorted(shards, key=node_key), node_key)
    }


def _select_shards(
    hashes: np.ndarray, shards: Sequence[Shard], levels: Sequence[str]
) -> np.ndarray:
    shard_numbers = np.full(len(hashes), shards[0].number, np.int32)
    if len(shards) > 1 and len(hashes):
        children = _group_by_level(shards, levels[0])
        child_indices = _rendezvous_scores(hashes, children).argmin(axis=0)
        for index, members in enumerate(children.values()):
            shard_numbers[child_indices == index] = _select_shards(
                hashes[child_indices == index], members, levels[1:]
            )
    return shard_numbers


def _rendezvous_scores(
    hashes: np.ndarray, children: dict[str, list[Shard]]
) -> np.ndarray:
    """Return one row of scores per child. A child's probability of scoring lowest is proportional to its weight."""
    name_hashes = np.array(
        [xxhash.xxh64_intdigest(name.encode()) for name in children], np.uint64
    )
    weights = np.array(
        [math.fsum(shard.weight for shard in shards) for shards in children.values()]
    )
    mixed = hashes ^ name_hashes[:, None]
    # Apply the SplitMix64 finaliser.
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return -np.log((((mixed ^ mixed >> 31) >> 11) + 1) / 2.0**53) / weights[:, None]
