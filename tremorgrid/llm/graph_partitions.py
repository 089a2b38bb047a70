"""Learn a partitioning of a vector space from a bounded sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut, and a small classifier
assigns all other vectors to those partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tremorgrid.llm.blocks import lengths_to_offsets
from tremorgrid.llm.learning import fit_softmax

GRAPH_DEGREE = 10
_SMOOTHING_STEPS = 60
_REFINEMENT_STEPS = 10
_BATCH_ROWS = 256
# Clipping threshold in median absolute deviations. Outliers are still routed, but cannot overflow or distort the fit.
_MAX_Z_SCORE = 50.0


class Router(NamedTuple):
    """A softmax classifier that assigns vectors to partitions."""

    centre: np.ndarray
    scale: float
    weights: np.ndarray
    bias: np.ndarray

    def log_chances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log-probability of each partition, with one row per vector."""
        logits = (
            _standardize(vectors, self.centre, self.scale) @ self.weights + self.bias
        )
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


class RouterTree(NamedTuple):
    """A root router, plus a second-level router per partition if one sample is too small to learn enough partitions."""

    root: Router
    branches: Sequence[Router] = ()

    @property
    def partitions(self) -> int:
        """The number of leaf partitions."""
        return sum(len(branch.bias) for branch in self.branches or [self.root])

    def likeliest(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf partition by greedily taking the most probable branch at each level."""
        branch_ids = self.root.log_chances(vectors).argmax(axis=1)
        partition_ids = branch_ids.astype(np.int32)
        for branch_id, branch in enumerate(self.branches):
            mask = branch_ids == branch_id
            partition_ids[mask] = branch_id * len(branch.bias) + branch.log_chances(
                vectors[mask]
            ).argmax(axis=1)
        return partition_ids

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability, with one row per vector."""
        log_probs = self.root.log_chances(vectors)
        if self.branches:
            branch_log_probs = [branch.log_chances(vectors) for branch in self.branches]
            log_probs = np.hstack(
                [
                    log_probs[:, [i]] + conditional
                    for i, conditional in enumerate(branch_log_probs)
                ]
            )
        return np.argsort(-log_probs, axis=1, kind="stable").astype(np.int32)


def fit_router(sample: np.ndarray, levels: int, seed: int = 0) -> Router:
    """Fit a router for ``2 ** levels`` partitions, using soft labels averaged over each vector and its neighbours."""
    centre = np.median(sample, axis=0)
    deviations = np.abs(sample - centre)
    scale = float(np.median(deviations[deviations > 0])) if deviations.any() else 1.0
    points = _standardize(sample, centre, scale).astype(np.float32)
    neighbours = build_knn_graph(points, GRAPH_DEGREE)
    membership = np.eye(1 << levels, dtype=np.float32)[
        partition_graph(neighbours, levels, seed)
    ]
    targets = (membership + sum(membership[column] for column in neighbours.T)) / (
        1 + neighbours.shape[1]
    )
    return Router(
        centre,
        scale,
        *fit_softmax(points, targets, steps=80, rate=0.05, weight_decay=1e-5),
    )


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the unordered indexes of each point's ``degree`` nearest neighbours, excluding the point itself."""
    degree = min(degree, len(points) - 1)
    half_sq_norms = np.einsum("ij,ij->i", points, points) / 2
    batches = []
    for start in range(0, len(points), _BATCH_ROWS):
        distance_scores = half_sq_norms - points[start : start + _BATCH_ROWS] @ points.T
        np.fill_diagonal(distance_scores[:, start:], np.inf)
        batches.append(
            np.argpartition(distance_scores, degree, axis=1)[:, :degree].copy()
        )
    return np.vstack(batches)


def partition_graph(neighbours: np.ndarray, levels: int, seed: int = 0) -> np.ndarray:
    """Assign each node to one of ``2 ** levels`` partitions whose sizes differ by at most one.

    Each level bisects all partitions at once. Smoothing random values along a partition's edges approximates its
    Fiedler vector, whose median gives the initial cut. Refinement then moves nodes to the side that holds most of
    their neighbours, with equal numbers moving in each direction.
    """
    num_nodes = len(neighbours)
    rng = np.random.default_rng(seed)
    node_ids = np.repeat(np.arange(num_nodes), neighbours.shape[1])
    src = np.append(node_ids, neighbours)
    dst = np.append(neighbours, node_ids)
    partition_ids = np.zeros(num_nodes, np.int64)
    for _ in range(levels):
        is_internal = partition_ids[src] == partition_ids[dst]
        src = src[is_internal]
        dst = dst[is_internal]
        sizes = np.bincount(partition_ids)[partition_ids]
        degrees = np.bincount(src, minlength=num_nodes)
        values = rng.normal(size=num_nodes)
        for _ in range(_SMOOTHING_STEPS):
            values = (
                np.bincount(src, values[dst], num_nodes) + values * (1 + degrees / 2)
            ) / (1 + 1.5 * degrees)
            values -= np.bincount(partition_ids, values)[partition_ids] / sizes
            values /= (
                np.sqrt(np.bincount(partition_ids, values**2)[partition_ids] / sizes)
                + 1e-12
            )
        sides = _split_at_median(partition_ids, values)
        for _ in range(_REFINEMENT_STEPS):
            sides = _split_at_median(
                partition_ids,
                np.bincount(src, 2 * sides[dst] - 1, num_nodes) + sides + 0.1 * values,
            )
        partition_ids = 2 * partition_ids + sides
    return partition_ids


def _split_at_median(partition_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    sizes = np.bincount(partition_ids)
    ranks = np.empty(len(partition_ids), np.int64)
    ranks[np.lexsort((values, partition_ids))] = np.arange(len(partition_ids))
    return (ranks >= (lengths_to_offsets(sizes) + sizes // 2)[partition_ids]).astype(
        np.int64
    )


def _standardize(vectors: np.ndarray, centre: np.ndarray, scale: float) -> np.ndarray:
    return (
        np.clip(vectors - centre, -_MAX_Z_SCORE * scale, _MAX_Z_SCORE * scale) / scale
    )
