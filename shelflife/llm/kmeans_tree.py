"""A hierarchical k-means tree with best-bin-first traversal for inner product search, based on Muja and Lowe (2009)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12
#: The tree clips components to this magnitude so that sums of squares cannot overflow. Scores use unclipped vectors.
_MAX_ABS_VALUE = 1e100


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. Leaf ids are assigned depth first, so nearby ids hold similar vectors.

    A node's ``reach`` is the expected margin by which its best member outscores its centroid for a unit-length query.
    """

    centroids: np.ndarray
    reach: np.ndarray
    children: dict[int, range]
    leaves: dict[int, int]

    @classmethod
    def fit(
        cls,
        vectors: np.ndarray,
        branching: int,
        leaf_size: int,
        rows_per_vector: float = 1.0,
        max_leaves: float = math.inf,
    ) -> KMeansTree:
        """Recursively split ``vectors`` into at most ``branching`` clusters until each fits within ``leaf_size``.

        Each sampled vector represents ``rows_per_vector`` rows. Splitting also stops at ``max_leaves``.
        """
        rng = np.random.default_rng(0)
        centroids = [np.zeros(vectors.shape[1])]
        radii = [0.0]
        children = {}
        stack = [(0, _clip_vectors(vectors))]
        while stack:
            node, members = stack.pop()
            num_other_leaves = len(centroids) - len(children) - 1
            k = min(
                branching,
                math.ceil(len(members) / leaf_size),
                max_leaves - num_other_leaves,
            )
            if len(clusters := _k_means(members, k, rng)) > 1:
                children[node] = range(len(centroids), len(centroids) + len(clusters))
                centroids += [cluster.mean(axis=0) for cluster in clusters]
                radii += [
                    _estimate_cluster_radius(cluster, rows_per_vector)
                    for cluster in clusters
                ]
                stack += zip(children[node], clusters, strict=True)
        return cls(
            np.array(centroids), np.array(radii), children, _assign_leaf_ids(children)
        )

    def grafted(self, subtrees: Mapping[int, KMeansTree]) -> KMeansTree:
        """Return a new tree with leaves replaced by ``subtrees``, keyed by leaf id. All leaf ids are reassigned."""
        centroids = [self.centroids]
        radii = [self.reach]
        children = dict(self.children)
        num_nodes = len(self.reach)
        for node, leaf_id in self.leaves.items():
            if subtree := subtrees.get(leaf_id):
                # The subtree's root reuses the old leaf node. Its other nodes are appended after the existing ones.
                offset = num_nodes - 1
                for parent, child_ids in subtree.children.items():
                    children[parent + offset if parent else node] = range(
                        child_ids.start + offset, child_ids.stop + offset
                    )
                centroids.append(subtree.centroids[1:])
                radii.append(subtree.reach[1:])
                num_nodes += len(subtree.reach) - 1
        return KMeansTree(
            np.concatenate(centroids),
            np.concatenate(radii),
            children,
            _assign_leaf_ids(children),
        )

    @property
    def dimensions(self) -> int:
        return self.centroids.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by following the nearest centroid at every level."""
        vectors = _clip_vectors(vectors)
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node in self.leaves:
                leaf_ids[rows] = self.leaves[node]
            elif len(rows):
                nearest = _nearest_centroids(
                    vectors[rows], self.centroids[self.children[node]]
                )
                stack += [
                    (child, rows[nearest == index])
                    for index, child in enumerate(self.children[node])
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaf ids in best-bin-first order, keeping unexplored branches in one priority queue."""
        query = _clip_vectors(query)
        norm, queue = math.sqrt(query @ query), [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node in self.leaves:
                yield self.leaves[node]
                continue
            child_ids = self.children[node]
            scores = (
                self.centroids[child_ids.start : child_ids.stop] @ query
                + norm * self.reach[child_ids.start : child_ids.stop]
            )
            for branch in zip((-scores).tolist(), child_ids, strict=True):
                heapq.heappush(queue, branch)


def _clip_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors.clip(-_MAX_ABS_VALUE, _MAX_ABS_VALUE)


def _assign_leaf_ids(children: Mapping[int, range]) -> dict[int, int]:
    leaves, stack = {}, [0]
    while stack:
        if (node := stack.pop()) in children:
            stack += children[node]
        else:
            leaves[node] = len(leaves)
    return leaves


def _estimate_cluster_radius(cluster: np.ndarray, rows_per_vector: float) -> float:
    """Estimate the radius as sqrt(2 ln n) standard deviations, roughly the maximum of n centred normal samples."""
    return math.sqrt(
        2 * math.log(len(cluster) * rows_per_vector) * cluster.var(axis=0).mean()
    )


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Split ``vectors`` into at most ``k`` clusters, using k-means++ to avoid duplicate initial centroids."""
    if k < 2:
        return [vectors]
    centroids, distances = [], np.ones(len(vectors))
    while len(centroids) < k and distances.any():
        centroids.append(
            vectors[rng.choice(len(vectors), p=distances / distances.sum())]
        )
        new_distances = ((vectors - centroids[-1]) ** 2).sum(axis=1)
        distances = (
            np.minimum(distances, new_distances)
            if len(centroids) > 1
            else new_distances
        )
    for _ in range(_LLOYD_ITERATIONS):
        nearest = _nearest_centroids(vectors, np.array(centroids))
        clusters = [vectors[nearest == index] for index in np.unique(nearest)]
        centroids = [cluster.mean(axis=0) for cluster in clusters]
    return clusters


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)
