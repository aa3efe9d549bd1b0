"""Hierarchical k-means tree over unit vectors with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 15


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree numbered depth-first from root 0, so nearby leaves have nearby ids."""

    centres: np.ndarray
    children: list[list[int]]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if len(rows) and (children := self.children[node]):
                nearest = (vectors[rows] @ self.centres[children].T).argmax(axis=1)
                stack += [
                    (child, rows[nearest == i]) for i, child in enumerate(children)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order via a priority queue of unexplored branches."""
        distances = (-self.centres @ query).tolist()
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                (_, node), *siblings = sorted(
                    (distances[child], child) for child in children
                )
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield node


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow or underflow when computing its norm.

    Cosine similarities are unchanged.
    """
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize each row to unit length."""
    vectors = rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_tree(sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
    """Fit a tree by recursively clustering unit vectors with spherical k-means.

    A node becomes a leaf when it has at most `leaf_size` points or cannot be split.
    """
    rng = np.random.default_rng(0)
    centroids, children = [], []
    stack = [(None, np.zeros(sample.shape[1]), sample)]
    while stack:
        parent, centroid, points = stack.pop()
        node = len(centroids)
        centroids.append(centroid)
        children.append([])
        if parent is not None:
            children[parent].append(node)
        if len(points) > leaf_size:
            n_clusters = min(branching, -(-len(points) // leaf_size))
            means, labels = _spherical_kmeans(points, n_clusters, rng)
            if len(cluster_ids := np.unique(labels)) > 1:
                stack += [
                    (node, means[label], points[labels == label])
                    for label in cluster_ids
                ]
    return KMeansTree(np.array(centroids), children)


def _spherical_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    means = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        sums = np.eye(n_clusters)[(points @ means.T).argmax(axis=1)].T @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=means, where=norms > 0)
    return means, (points @ means.T).argmax(axis=1)
