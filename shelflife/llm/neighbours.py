"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The top-level tree is fitted on a bounded sample. Executors fit a subtree under each of its leaves, so the leaf count
grows with the square root of the row count, and every row is stored with its leaf. A query traverses the tree in
best-bin-first order and is scored against the rows in the leaves it probes. The required probe count (``visits``)
depends on the data, so it is calibrated: exact neighbours are computed by brute force for a sample of the queries, and
the probe count is increased until the target recall is reached.

Adjacent leaves are grouped into shards (the ``shelf`` column), and a query is routed once to each shard it probes.
Shards with many rows or queries are split into blocks, so task memory stays bounded under skew, even if one vector
makes up a third of the data.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from shelflife.llm.batches import map_arrow_partitions, get_column_type
from shelflife.llm.kmeans_tree import KMeansTree
from shelflife.llm.sampling import (
    DRAW_COLUMN,
    to_matrix,
    bounded_sample,
    collect_sample,
    uniform_draw,
)
from shelflife.operators.dedup import deduplicate_by_key
from shelflife.session import materialize

_MAX_SCORES_PER_BATCH = 1 << 21
_QUERIES_PER_BATCH = 64
_BLOCK_KEYS = ("shelf", "row_block", "query_block")
#: Headroom multiplier on the minimum leaf count, since k-means produces many underfilled clusters.
_LEAF_BUDGET_FACTOR = 3
#: Leaves exceeding their planned size by this factor are checked for duplicate vectors, which k-means cannot separate.
_SKEW_FACTOR = 4


class Calibration(NamedTuple):
    """The number of leaves to probe and the recall it achieves on the query sample."""

    visits: int
    recall: float


def get_valid_vectors(
    rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return the ``id`` and ``vector`` of valid rows, deduplicated by id by keeping the greatest vector.

    Drops rows with a null id, and vectors that are null, empty, all zero or contain a null or non-finite value.
    """
    vectors_df = rows.select(col(vec_id).alias("id"), col(vector).alias("vector"))
    is_finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_df = vectors_df.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return materialize(deduplicate_by_key(valid_df, ["id"], ["vector"]))


@dataclass(frozen=True)
class VectorIndex:
    """Materialised ``rows`` with their assigned ``leaf``. Prepare vectors and queries with :func:`get_valid_vectors`."""

    tree: Broadcast
    rows: DataFrame
    leaf_rows: np.ndarray
    planned_leaf_rows: float
    block_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        sample_rows: int = 32_768,
        branching: int = 16,
        leaf_size: int = 64,
        tree_bytes: int = 64 << 20,
        block_rows: int = 32_768,
    ) -> VectorIndex:
        """Index all vectors with the most common dimensionality.

        The top-level tree is fitted on at most ``sample_rows`` vectors, and each subtree has roughly the same limit. A
        leaf holds up to ``leaf_size`` sampled vectors. The tree is broadcast: the sample size bounds the top level, and
        the centroids of all subtrees use at most ``tree_bytes``. A task holds about ``block_rows`` rows and as many
        queries at a time.
        """
        length_counts_df = (
            vectors.groupBy(F.size("vector").alias("length"))
            .count()
            .orderBy(desc("count"), "length")
        )
        dimensions, row_count = length_counts_df.first() or (1, 0)
        vectors, sc = (
            vectors.where(F.size("vector") == dimensions),
            vectors.sparkSession.sparkContext,
        )
        sample = _to_vector_matrix(
            collect_sample(bounded_sample(vectors, "id", sample_rows)), dimensions
        )
        fit_tree = partial(KMeansTree.fit, branching=branching, leaf_size=leaf_size)
        sample_size = max(len(sample), 1)
        fitted_tree = fit_tree(sample, rows_per_vector=row_count / sample_size)

        # A tree has fewer than two nodes per leaf, each storing a centroid and a radius as doubles.
        max_leaves = tree_bytes // (2 * 8 * (dimensions + 1))
        target_sample_size = min(
            row_count,
            leaf_size
            * min(2 * math.isqrt(row_count), max_leaves // _LEAF_BUDGET_FACTOR),
        )
        if target_sample_size >= 2 * sample_size:
            leaf_fractions = (
                np.bincount(
                    fitted_tree.leaves_of(sample), minlength=len(fitted_tree.leaves)
                ).clip(1)
                / sample_size
            )
            sample_rates = (
                np.minimum(target_sample_size, sample_rows / leaf_fractions) / row_count
            )
            leaf_budgets = leaf_fractions / leaf_fractions.sum() * max_leaves
            subtrees = _fit_subtrees(
                vectors,
                sc.broadcast(fitted_tree),
                fit_tree,
                sample_rates,
                leaf_budgets.astype(int),
            )
            fitted_tree = fitted_tree.grafted(subtrees)
            sample_size = target_sample_size

        tree = sc.broadcast(fitted_tree)
        rows = materialize(_assign_leaves(vectors, tree))
        return cls(
            tree,
            rows,
            _count_by_value(rows, "leaf", len(fitted_tree.leaves)),
            leaf_size * row_count / sample_size,
            block_rows,
        )

    def for_top(self, k: int) -> VectorIndex:
        """Return an index with excess duplicate vectors pruned from skewed leaves, preserving the top ``k`` results.

        Ties go to the lowest id and only self-matches are excluded, so only the first ``k + 1`` duplicates are needed.
        """
        skewed_leaves = np.flatnonzero(
            self.leaf_rows > max(_SKEW_FACTOR * self.planned_leaf_rows, k + 1)
        )
        if not len(skewed_leaves):
            return self
        is_skewed = col("leaf").isin(skewed_leaves.tolist())
        # Spark plans a filter on the row number as a partial limit before the shuffle.
        duplicate_rank = row_number().over(
            Window.partitionBy("leaf", "vector").orderBy("id")
        )
        ranked_df = self.rows.where(is_skewed).withColumn("copy", duplicate_rank)
        pruned_df = materialize(ranked_df.where(col("copy") <= k + 1).drop("copy"))
        leaf_rows = self.leaf_rows.copy()
        leaf_rows[skewed_leaves] = _count_by_value(pruned_df, "leaf", len(leaf_rows))[
            skewed_leaves
        ]
        return replace(
            self,
            rows=self.rows.where(~is_skewed).unionByName(pruned_df),
            leaf_rows=leaf_rows,
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        sample_queries: int = 400,
    ) -> Calibration:
        """Increase the probe count until a sample of the queries reaches ``recall`` against brute-force search."""
        if not 0 <= recall <= 1:
            raise ValueError("recall must be from 0 to 1")
        sample_df = bounded_sample(
            self._comparable(queries), "id", sample_queries
        ).drop(DRAW_COLUMN)
        exact_by_query = self.search(sample_df, k, visits=len(self.leaf_rows)).groupBy(
            col("query_id").alias("id")
        )
        ground_truth_df = _repartition_queries(
            sample_df.join(
                exact_by_query.agg(collect_list("leaf").alias("leaves")), "id"
            )
        )
        probe_ranks = map_arrow_partitions(
            ground_truth_df, partial(_compute_probe_ranks, tree=self.tree), "turn int"
        ).toArrow()["turn"]
        required_visits = np.array(probe_ranks.to_pylist() or [1])
        visits = 1
        while np.mean(required_visits <= visits) < recall:
            visits = min(math.ceil(visits * 1.05), len(self.leaf_rows))
        return Calibration(visits, float(np.mean(required_visits <= visits)))

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return each query's top ``k`` in ``visits`` leaves as ``query_id``, ``rank``, ``id``, ``score`` and ``leaf``.

        More leaves are probed if those hold too few rows. Self-matches are excluded, ties go to the lowest id, and
        queries with mismatched dimensions return no rows. Call :meth:`for_top` first if vectors may be duplicated.
        """
        shard_by_leaf = self._shelves()
        id_schema = f"query_id {get_column_type(queries, 'id')}, id {get_column_type(self.rows, 'id')}"
        route = partial(
            _route_queries,
            tree=self.tree,
            leaf_rows=self.leaf_rows,
            shelves=shard_by_leaf,
            visits=visits,
            k=k,
        )
        repartitioned_queries = _repartition_queries(self._comparable(queries))
        routed_queries = materialize(
            map_arrow_partitions(
                repartitioned_queries,
                route,
                f"{_vector_schema(queries)}, shelf int, leaves array<int>",
            )
        )
        routed_queries, rows = self._in_blocks(routed_queries, shard_by_leaf)
        dimensions = self.tree.value.dimensions

        def search_block(block_queries: pa.Table, block_rows: pa.Table) -> pa.Table:
            return _top_k_in_block(block_queries, block_rows, dimensions, k)

        blocks = routed_queries.groupBy(*_BLOCK_KEYS).cogroup(
            rows.groupBy(*_BLOCK_KEYS)
        )
        candidates_df = blocks.applyInArrow(
            search_block, f"{id_schema}, score double, leaf int"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "id", "score", "leaf"
        ).where(col("rank") <= k)

    def _comparable(self, queries: DataFrame) -> DataFrame:
        return queries.where(F.size("vector") == self.tree.value.dimensions)

    def _shelves(self) -> np.ndarray:
        """Map each leaf to a shard. The target shard size is one block, or less if that would leave cores idle."""
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        shard_size = min(self.block_rows, self.leaf_rows.sum() // (2 * parallelism) + 1)
        return np.unique(
            (np.cumsum(self.leaf_rows) - self.leaf_rows) // shard_size,
            return_inverse=True,
        )[1].astype(np.int32)

    def _in_blocks(
        self, visitors: DataFrame, shard_by_leaf: np.ndarray
    ) -> tuple[DataFrame, DataFrame]:
        """Hash each shard's queries and rows into blocks, replicating each side across the other side's blocks."""
        spark = visitors.sparkSession
        rows_per_shard = np.bincount(shard_by_leaf, self.leaf_rows)
        queries_per_shard = _count_by_value(visitors, "shelf", len(rows_per_shard))
        active_shards = np.flatnonzero(rows_per_shard * queries_per_shard).astype(
            np.int32
        )
        block_counts = {
            name: np.maximum(
                np.rint(counts[active_shards] / self.block_rows), 1
            ).astype(np.int32)
            for name, counts in {
                "row_blocks": rows_per_shard,
                "query_blocks": queries_per_shard,
            }.items()
        }
        # Both lookup tables have at most one row per leaf, so they are safe to broadcast.
        block_counts_df = broadcast(
            spark.createDataFrame(pa.table({"shelf": active_shards} | block_counts))
        )
        leaves = np.arange(len(shard_by_leaf), dtype=np.int32)
        shard_lookup_df = broadcast(
            spark.createDataFrame(pa.table({"leaf": leaves, "shelf": shard_by_leaf}))
        )

        def assign_blocks(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
            return (
                df.join(block_counts_df, "shelf")
                .withColumn(
                    hash_col, pmod(xxhash64("id"), col(f"{hash_col}s")).cast("int")
                )
                .withColumn(
                    replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
                )
                .drop(*block_counts)
            )

        rows = self.rows.join(shard_lookup_df, "leaf")
        return assign_blocks(visitors, "query_block", "row_block"), assign_blocks(
            rows, "row_block", "query_block"
        )


def find_nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    *,
    recall: float = 0.95,
) -> DataFrame:
    """Return the approximate top ``k`` rows by inner product for each query, or all rows if there are fewer.

    The columns are ``query_id``, 1-based ``rank``, the row's id, ``score`` as a double, and the ``leaf_visits`` and
    ``calibrated_recall`` of the search. See :func:`get_valid_vectors` and :class:`VectorIndex` for filtering and
    tie-breaking rules. The result is empty if either input has no valid rows. A score that overflows is infinite.
    """
    index = VectorIndex.build(get_valid_vectors(rows, vec_id, vector)).for_top(k)
    valid_queries = get_valid_vectors(queries, vec_id, vector)
    calibration = index.calibrate(valid_queries, k, recall)
    return index.search(valid_queries, k, calibration.visits).select(
        "query_id",
        "rank",
        col("id").alias(vec_id),
        "score",
        lit(calibration.visits).alias("leaf_visits"),
        lit(calibration.recall).alias("calibrated_recall"),
    )


def _vector_schema(vectors: DataFrame) -> str:
    return f"id {get_column_type(vectors, 'id')}, vector {get_column_type(vectors, 'vector')}"


def _to_vector_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    return to_matrix(rows["vector"], dimensions).astype(np.float64)


def _count_by_value(rows: DataFrame, column: str, size: int) -> np.ndarray:
    """Count the rows for each value of ``column`` in ``range(size)``."""
    counts_table = rows.groupBy(column).count().toArrow()
    counts = np.zeros(size, np.int64)
    counts[counts_table[column].to_numpy()] = counts_table["count"].to_numpy()
    return counts


def _repartition_queries(queries: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, since queries are small in bytes but tree traversal is CPU-intensive."""
    return queries.repartition(queries.sparkSession.sparkContext.defaultParallelism)


def _assign_leaves(vectors: DataFrame, tree: Broadcast) -> DataFrame:
    def append_leaf_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            (
                *batch.columns,
                tree.value.leaves_of(_to_vector_matrix(batch, tree.value.dimensions)),
            )
            for batch in batches
        )

    return map_arrow_partitions(
        vectors, append_leaf_ids, f"{_vector_schema(vectors)}, leaf int"
    )


def _fit_subtrees(
    vectors: DataFrame,
    top_tree: Broadcast,
    fit_tree: partial[KMeansTree],
    sample_rates: np.ndarray,
    leaf_budgets: np.ndarray,
) -> dict[int, KMeansTree]:
    """Fit a subtree for each leaf of ``top_tree`` on the executors, using its sampling rate and leaf budget."""

    def fit_subtree(group: pa.Table) -> pa.Table:
        leaf = group["leaf"][0].as_py()
        sample = _to_vector_matrix(group.sort_by("id"), top_tree.value.dimensions)
        subtree = fit_tree(
            sample,
            rows_per_vector=1 / sample_rates[leaf],
            max_leaves=leaf_budgets[leaf],
        )
        return pa.table({"leaf": group["leaf"][:1], "subtree": [pickle.dumps(subtree)]})

    assigned_df = _assign_leaves(
        vectors.where(uniform_draw("id") < float(sample_rates.max())), top_tree
    )
    samples_df = assigned_df.where(uniform_draw("id") < lit(sample_rates)[col("leaf")])
    samples_by_leaf = samples_df.repartition(
        vectors.sparkSession.sparkContext.defaultParallelism, "leaf"
    ).groupBy("leaf")
    subtrees_df = samples_by_leaf.applyInArrow(fit_subtree, "leaf int, subtree binary")
    return {leaf: pickle.loads(subtree) for leaf, subtree in subtrees_df.collect()}


def _compute_probe_ranks(
    batches: Iterator[pa.RecordBatch], tree: Broadcast
) -> Iterator[tuple]:
    """Yield the 1-based rank of each of a query's ``leaves`` in its best-bin-first probe order."""
    for batch in batches:
        for query, leaves in zip(
            _to_vector_matrix(batch, tree.value.dimensions),
            batch["leaves"].to_pylist(),
            strict=True,
        ):
            rank_by_leaf, remaining_leaves = {}, set(leaves)
            for rank, leaf in enumerate(tree.value.best_bins(query), 1):
                rank_by_leaf[leaf] = rank
                remaining_leaves.discard(leaf)
                if not remaining_leaves:
                    break
            yield ([rank_by_leaf[leaf] for leaf in leaves],)


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    tree: Broadcast,
    leaf_rows: np.ndarray,
    shelves: np.ndarray,
    visits: int,
    k: int,
) -> Iterator[tuple]:
    """Emit one row per query and probed shard, listing the leaves to probe in that shard."""
    leaf_sizes = leaf_rows.tolist()
    shard_by_leaf = shelves.tolist()
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BATCH):
            queries = batch.slice(start, _QUERIES_PER_BATCH)
            routes = []
            for query_index, query in enumerate(
                _to_vector_matrix(queries, tree.value.dimensions)
            ):
                leaves, candidate_count = [], 0
                for leaf in (
                    tree.value.best_bins(query)
                    if visits < len(leaf_sizes)
                    else range(len(leaf_sizes))
                ):
                    leaves.append(leaf)
                    candidate_count += leaf_sizes[leaf]
                    if len(leaves) >= visits and candidate_count > k:
                        break
                routes += [
                    (query_index, shard, list(group))
                    for shard, group in groupby(
                        sorted(leaves), shard_by_leaf.__getitem__
                    )
                ]
            query_indices, *columns = zip(*routes, strict=True)
            yield *queries.take(list(query_indices)).columns, *columns


@np.errstate(over="ignore", invalid="ignore")
def _top_k_in_block(
    visitors: pa.Table, rows: pa.Table, dimensions: int, k: int
) -> pa.Table:
    visitors = visitors.combine_chunks()
    rows = rows.sort_by("leaf")
    vectors = _to_vector_matrix(rows, dimensions)
    row_leaves = rows["leaf"].to_numpy()
    id_ranks = pc.rank(rows["id"].combine_chunks()).to_numpy()
    self_match_indices = (
        pc.index_in(visitors["id"], rows["id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    visits = visitors["leaves"].combine_chunks()
    max_norm = np.linalg.norm(vectors, axis=1).max(initial=0)
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for batch_indices in (
        _batch_queries(visits, row_leaves) if len(visitors) and len(rows) else []
    ):
        queries = _to_vector_matrix(
            visitors.select(["vector"]).take(batch_indices), dimensions
        )
        tolerance = 1e-12 * max_norm * np.linalg.norm(queries, axis=1)
        # Fetch one extra candidate, since the top results may include a self-match.
        pairs = _find_candidate_pairs(
            queries, visits.take(batch_indices), vectors, row_leaves, k + 1, tolerance
        )
        query_indices, row_indices = pairs[
            :, self_match_indices[batch_indices][pairs[0]] != pairs[1]
        ]
        scores = _compute_inner_products(queries, query_indices, vectors, row_indices)
        order = np.lexsort((id_ranks[row_indices], -scores, query_indices))
        top_k = order[
            np.arange(len(order))
            - np.searchsorted(query_indices[order], query_indices[order])
            < k
        ]
        results.append(
            (batch_indices[query_indices[top_k]], row_indices[top_k], scores[top_k])
        )
    query_indices, row_indices, scores = map(np.concatenate, zip(*results, strict=True))
    ids, leaves = rows.select(["id", "leaf"]).take(row_indices).columns
    return pa.table(
        {
            "query_id": visitors["id"].take(query_indices),
            "id": ids,
            "score": scores,
            "leaf": leaves,
        }
    )


def _batch_queries(visits: pa.Array, row_leaves: np.ndarray) -> list[np.ndarray]:
    """Sort query indices by their first leaf and split them into batches whose scores fit in memory."""
    query_indices = pc.list_parent_indices(visits).to_numpy()
    probed_leaves = visits.flatten().to_numpy()
    leaf_sizes = np.searchsorted(row_leaves, probed_leaves, "right") - np.searchsorted(
        row_leaves, probed_leaves
    )
    order = np.argsort(pc.list_element(visits, 0).to_numpy(), kind="stable")
    batch_ids = (
        np.cumsum(np.bincount(query_indices, leaf_sizes)[order])
        // _MAX_SCORES_PER_BATCH
    )
    return np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1)


def _find_candidate_pairs(
    queries: np.ndarray,
    visits: pa.Array,
    vectors: np.ndarray,
    row_leaves: np.ndarray,
    k: int,
    tolerance: np.ndarray,
) -> np.ndarray:
    """Return the (query index, row index) pairs that score within ``tolerance`` of the query's top ``k``.

    Runs one matrix multiplication per leaf, between its queries and its rows, so unprobed leaves cost nothing.
    """
    probe_query_indices = pc.list_parent_indices(visits).to_numpy()
    probed_leaves = visits.flatten().to_numpy()
    order = np.argsort(probed_leaves, kind="stable")
    leaves, probe_starts = np.unique(probed_leaves[order], return_index=True)
    row_starts = np.searchsorted(row_leaves, leaves)
    row_ends = np.searchsorted(row_leaves, leaves, "right")
    top_scores = np.full((len(queries), k), -np.inf)
    leaf_scores = []
    for query_indices, start, end in zip(
        np.split(probe_query_indices[order], probe_starts[1:]),
        row_starts,
        row_ends,
        strict=True,
    ):
        scores = queries[query_indices] @ vectors[start:end].T
        top_scores[query_indices] = np.partition(
            np.hstack([top_scores[query_indices], scores]), -k, axis=1
        )[:, -k:]
        leaf_scores.append((query_indices, start, scores))
    thresholds = top_scores.min(axis=1) - tolerance
    pairs = []
    for query_indices, start, scores in leaf_scores:
        # Negate the comparison so that all rows remain candidates if overflow made a threshold NaN.
        query_offsets, row_offsets = np.nonzero(
            ~(scores < thresholds[query_indices, None])
        )
        pairs.append(np.stack([query_indices[query_offsets], start + row_offsets]))
    return np.hstack(pairs)


def _compute_inner_products(
    queries: np.ndarray,
    query_indices: np.ndarray,
    vectors: np.ndarray,
    row_indices: np.ndarray,
) -> np.ndarray:
    """Compute the inner products of the given (query, row) pairs with a deterministic summation order.

    Rounding in a matrix multiplication varies by position, which would give identical vectors different scores.
    """
    products = np.zeros(len(query_indices))
    for query_components, vector_components in zip(queries.T, vectors.T, strict=True):
        products += query_components[query_indices] * vector_components[row_indices]
    return products
