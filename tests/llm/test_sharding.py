from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from shelflife.llm.sharding import (
    Shard,
    ShardTree,
    assign_shards,
    assign_slots,
    write_shards,
)
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, to_sorted_tuples

HASHES = np.random.default_rng(1).integers(0, 2**64, 60_000, np.uint64)


@pytest.mark.parametrize("count", [1, 2, 5, 19, 20, 21, 39, 40, 41, 47])
def test_adding_shard_rebalances_rows_only_to_new_shard(count):
    before, after = (
        ShardTree.regular(num_shards).place(HASHES) for num_shards in (count, count + 1)
    )
    assert set(after[after != before]) == {count}
    assert np.bincount(after) == pytest.approx(
        [len(HASHES) / (count + 1)] * (count + 1), rel=0.12
    )


def test_distributes_rows_by_weight_across_online_shards():
    shards = [
        Shard(0, "a", "x", 1),
        Shard(1, "a", "x", 3),
        Shard(2, "a", "y", 9, online=False),
        Shard(3, "b", "x", 6),
    ]
    assignments = ShardTree(shards).place(HASHES)
    assert np.bincount(assignments) / len(HASHES) == pytest.approx(
        [0.1, 0.3, 0, 0.6], abs=0.01
    )
    assert (ShardTree(shards[::-1]).place(HASHES) == assignments).all()


def test_increasing_shard_weight_moves_rows_only_into_enclosing_subtrees():
    tree = ShardTree.regular(60)
    reweighted_tree = ShardTree(
        [
            replace(shard, weight=4) if shard.number == 0 else shard
            for shard in tree.shards
        ]
    )
    before = tree.place(HASHES)
    after = reweighted_tree.place(HASHES)
    # For each shard, the size of the smallest subtree containing both it and shard 0.
    subtree_sizes = np.array([1] + [5] * 4 + [20] * 15 + [60] * 40)
    moved = before != after
    assert (
        moved.any()
        and (subtree_sizes[after[moved]] < subtree_sizes[before[moved]]).all()
    )


@pytest.mark.parametrize(
    "shards", [[], [Shard(0, "a", "x", 0)], [Shard(0, "a", "x"), Shard(0, "b", "x")]]
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_slots_are_contiguous_with_edge_case_rows(spark):
    rows = (
        [(doc_id, "a") for doc_id in range(400)]
        + [(7, "a")] * 200
        + [(None, None), (None, ""), (-1, "b" * 10**6)]
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows),
        "shard",
        "slot",
        "hash_range",
        "first_slot",
        "count",
    )
    sharded_df = assign_shards(docs_df, ShardTree.regular(7))
    assert "Exchange" not in get_physical_plan(sharded_df)
    result_df = assign_slots(sharded_df)
    assert_same_rows(
        result_df.select(docs_df.columns).drop("shard", "slot"),
        docs_df.drop("shard", "slot"),
    )
    slots_by_shard = defaultdict(list)
    for shard, slot in to_sorted_tuples(result_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert len(slots_by_shard) == 7 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert result_df.select("doc_id", "shard").distinct().count() == 402
    assert assign_slots(sharded_df.limit(0)).isEmpty()


def test_written_shards_match_shard_assignments(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(50)]
    )
    tree = ShardTree.regular(3)
    write_shards(docs_df, tree, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")), assign_shards(docs_df, tree)
    )
