from __future__ import annotations

import math

import numpy as np
import pytest

from shelflife.llm.kmeans_tree import KMeansTree
from shelflife.llm.neighbours import (
    VectorIndex,
    find_nearest_neighbours,
    get_valid_vectors,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, to_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(16)
    points = rng.normal(size=(30, 16))[rng.integers(0, 30, count)] + 0.5 * rng.normal(
        size=(count, 16)
    )
    return (points * rng.uniform(0.7, 1.4, (count, 1))).astype(np.float32)


def brute_force_knn(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, pytest.approx(scores[vec_id], rel=1e-12))
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def test_traversal_visits_every_leaf_once():
    vectors = make_clustered_vectors(1000).astype(float)
    tree = KMeansTree.fit(vectors, branching=4, leaf_size=20)
    assert len(tree.children) > 5 and np.bincount(tree.leaves_of(vectors)).max() <= 30
    assert sorted(tree.best_bins(vectors[0])) == list(range(len(tree.leaves)))


def test_grafted_tree_matches_subtree_leaf_assignments():
    vectors = make_clustered_vectors(1000).astype(float)
    base_tree = KMeansTree.fit(vectors[:100], branching=4, leaf_size=20)
    coarse_leaves = base_tree.leaves_of(vectors)
    subtrees = {
        leaf: KMeansTree.fit(vectors[coarse_leaves == leaf], 3, 10, max_leaves=leaf + 1)
        for leaf in (0, 2, 5)
    }
    grafted_tree = base_tree.grafted(subtrees)
    assert len(grafted_tree.leaves) == len(base_tree.leaves) + 2 + 5
    assert sorted(grafted_tree.best_bins(vectors[0])) == list(
        range(len(grafted_tree.leaves))
    )
    fine_leaves = grafted_tree.leaves_of(vectors)
    assert (
        fine_leaves[coarse_leaves == 5]
        == 7 + subtrees[5].leaves_of(vectors[coarse_leaves == 5])
    ).all()
    assert (fine_leaves[coarse_leaves == 3] == 5).all() and (
        fine_leaves[coarse_leaves < 2] == coarse_leaves[coarse_leaves < 2]
    ).all()


def test_tree_grows_beyond_initial_sample_within_memory_budget(spark):
    vectors = make_clustered_vectors(6000)
    vectors_df = get_valid_vectors(
        make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    )
    base_index, bounded_index, full_index = (
        VectorIndex.build(
            vectors_df, sample_rows=200, leaf_size=20, tree_bytes=max_bytes
        )
        for max_bytes in (0, 30_000, 1 << 20)
    )
    assert (
        len(base_index.leaf_rows)
        < len(bounded_index.leaf_rows)
        < len(full_index.leaf_rows) / 2
    )
    assert (
        bounded_index.tree.value.centroids.nbytes
        <= base_index.tree.value.centroids.nbytes + 30_000
    )
    assert (
        full_index.leaf_rows.sum() == 6000
        and full_index.leaf_rows.max() < base_index.leaf_rows.max() / 4
    )
    queries_df = vectors_df.where("id % 20 = 0")
    visits = full_index.calibrate(queries_df, 10, sample_queries=100).visits
    actual_pairs = set(
        to_sorted_tuples(
            full_index.search(queries_df, 10, visits).select("query_id", "id")
        )
    )
    ground_truth = brute_force_knn(vectors, range(0, 6000, 20), 10)
    assert (
        np.mean(
            [
                (query_id, vec_id) in actual_pairs
                for query_id, _, vec_id, _ in ground_truth
            ]
        )
        >= 0.9
    )
    assert visits < len(full_index.leaf_rows) / 10


def test_calibrated_recall_generalises_to_held_out_queries_with_few_visits(spark):
    vectors = make_clustered_vectors(4000)
    vectors_df = get_valid_vectors(
        make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    )
    index = VectorIndex.build(vectors_df, sample_rows=2000, branching=6, leaf_size=20)
    calibration = index.calibrate(
        vectors_df.where("id % 20 = 1"), 10, recall=0.95, sample_queries=150
    )
    assert (
        index.rows.count() == 4000
        and calibration.recall >= 0.95
        and calibration.visits < len(index.leaf_rows) / 5
    )
    actual_pairs = set(
        to_sorted_tuples(
            index.search(
                vectors_df.where("id % 20 = 0"), 10, calibration.visits
            ).select("query_id", "id")
        )
    )
    ground_truth = brute_force_knn(vectors, range(0, 4000, 20), 10)
    assert (
        np.mean(
            [
                (query_id, vec_id) in actual_pairs
                for query_id, _, vec_id, _ in ground_truth
            ]
        )
        >= 0.9
    )


def test_exhaustive_search_is_exact_when_duplicates_span_blocks(spark):
    vectors = make_clustered_vectors(600)
    vectors[::3] = vectors[0]
    vectors_df = get_valid_vectors(
        make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    )
    index = VectorIndex.build(vectors_df, leaf_size=20, block_rows=25)
    result_df = index.search(
        vectors_df.where("id % 10 = 0"), 7, visits=len(index.leaf_rows)
    )
    assert to_sorted_tuples(result_df.drop("leaf")) == brute_force_knn(
        vectors, range(0, 600, 10), 7
    )
    assert index.search(vectors_df.where("id = 1"), 300, visits=1).count() == 300


def test_pruning_duplicate_vectors_preserves_top_k(spark):
    vectors = make_clustered_vectors(600)
    vectors[::3] = 2 * vectors[0]
    vectors_df = get_valid_vectors(
        make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    )
    index = VectorIndex.build(vectors_df, leaf_size=20).for_top(7)
    assert index.rows.count() == index.leaf_rows.sum() == 400 + 8
    result_df = index.search(
        vectors_df.where("id % 10 = 0"), 7, visits=len(index.leaf_rows)
    )
    assert to_sorted_tuples(result_df.drop("leaf")) == brute_force_knn(
        vectors, range(0, 600, 10), 7
    )


def test_breaks_score_ties_between_distinct_vectors_by_id(spark):
    vectors = np.random.default_rng(4).integers(1, 3, (500, 6)).astype(np.float32)
    vectors_df = get_valid_vectors(
        make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    )
    index = VectorIndex.build(vectors_df, leaf_size=20, block_rows=100)
    result_df = index.search(
        vectors_df.where("id % 10 = 0"), 25, visits=len(index.leaf_rows)
    )
    assert to_sorted_tuples(result_df.drop("leaf")) == brute_force_knn(
        vectors, range(0, 500, 10), 25
    )


def test_handles_invalid_vectors_and_duplicate_ids(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [0.5, 9.0]),
        (2, [2.0, 5.0]),
        (3, [2.0, -5.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = with_conflicting_columns(
        make_df(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 5), (None, [1.0, 1.0])],
            VECTOR_SCHEMA,
        ),
        "id",
        "rank",
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id NOT IN (2, 3, 4)"), 20
    )
    assert to_sorted_tuples(result_df.select(result_df.columns[:4])) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_handles_squared_norm_overflow_and_underflow(spark):
    vectors = make_clustered_vectors(300).astype(float)
    vectors[[7, 20]] *= [[1e170], [1e-200]]
    vectors_df = make_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), 5, recall=1
    )
    assert to_sorted_tuples(result_df.select(result_df.columns[:4])) == brute_force_knn(
        vectors, range(0, 300, 20), 5
    )


def test_empty_input_returns_no_neighbours(spark):
    assert find_nearest_neighbours(
        make_df(spark, [], VECTOR_SCHEMA),
        make_df(spark, [(1, [1.0])], VECTOR_SCHEMA),
        3,
    ).isEmpty()
