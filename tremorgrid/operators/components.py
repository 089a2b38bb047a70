"""Connected components of a graph, and roots of a forest."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorgrid.execution import materialize, pickle_by_value
from tremorgrid.operators.joins import Lookup

LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component`` (smallest connected node ID) for bigint edges ``a``, ``b``.

    Each task labels a bounded range of edges, collapsing paths of any length in one pass. Local components that
    share a node form a smaller graph, which is solved recursively. The recursion is shallow if adjacent nodes tend
    to have nearby IDs.
    """
    edges = materialize(
        edges.selectExpr("bigint(greatest(a, b)) AS a", "bigint(least(a, b)) AS b")
    )
    num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
    partitioned = edges.repartitionByRange(num_partitions, "a", "b")
    local_labels = materialize(
        partitioned.mapInArrow(
            pickle_by_value(_label_partition_components),
            "node bigint, component bigint",
        )
    )
    if num_partitions == 1:
        return local_labels

    nodes = materialize(
        local_labels.groupBy("node").agg(expr("min(component) AS piece"))
    )
    component_edges = (
        local_labels.join(nodes, "node")
        .where("component <> piece")
        .selectExpr("component AS a", "piece AS b")
    )
    merged = connected_components(
        component_edges.distinct(), links_per_task
    ).withColumnRenamed("node", "piece")
    relabelled = Lookup.of(merged).join(nodes, ["piece"], "left")
    return relabelled.selectExpr("node", "coalesce(component, piece) AS component")


def find_forest_roots(parents: DataFrame) -> DataFrame:
    """Return each ``node``, its ``root`` and its depth in ``steps``, given acyclic ``node``, ``parent`` rows.

    Uses pointer jumping: each iteration doubles the distance traversed from each node.
    """
    ancestors = parents.selectExpr(
        "node", "parent AS root", "1 AS steps", "true AS climbing"
    )
    while True:
        ancestor_lookup = Lookup.of(
            ancestors.selectExpr(
                "node AS root", "root AS higher", "steps AS further", "climbing AS more"
            )
        )
        ancestors = materialize(
            ancestor_lookup.join(ancestors, ["root"], "left").selectExpr(
                "node",
                "coalesce(higher, root) AS root",
                "steps + coalesce(further, 0) AS steps",
                "coalesce(more, false) AS climbing",
            )
        )
        if ancestors.where("climbing").isEmpty():
            return ancestors.drop("climbing")


def local_components(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes and the smallest node connected to each, given an in-memory (2, n) array of edge endpoints.

    Uses union-find: attach each root to its smallest adjacent root and compress paths until no edge spans two trees.
    """
    nodes, node_indices = np.unique(ends, return_inverse=True)
    a, b = node_indices.reshape(ends.shape)
    root = np.arange(len(nodes))
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return nodes, nodes[root]


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]:
        yield pa.record_batch(
            list(local_components(np.hstack(endpoints))), names=["node", "component"]
        )
