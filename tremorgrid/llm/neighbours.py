"""Approximate nearest neighbour search by Euclidean distance over learned partitions.

Each vector is stored in the partition that the :mod:`graph_partitions` router ranks highest for it. A query probes
several of its top-ranked partitions, and the candidates in them are ranked by exact distance. The number of probes
required depends on how clustered the vectors are, so it is calibrated against a brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tremorgrid.execution import stored
from tremorgrid.llm.blocks import lists_to_matrix
from tremorgrid.llm.graph_partitions import Router, RouterTree, fit_router
from tremorgrid.llm.sampling import uniform
from tremorgrid.reporting import log

SAMPLE_SIZE = 8192
CALIBRATION_QUERIES = 200
RECALL = 0.95
BLOCK_ROWS = 4096
_MIN_PARTITION_SAMPLES = 32
_MAX_BLOCK_ELEMENTS = 1 << 20
_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double, partition int"


class VectorIndex(NamedTuple):
    """Materialised rows of ``vec_id``, ``vector`` and ``partition``, with the router and the size of each partition."""

    rows: DataFrame
    router: RouterTree
    sizes: np.ndarray


def build_index(
    embeddings: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> VectorIndex:
    """Index all rows of ``vec_id`` and ``embedding``, training each router on at most ``sample_size`` vectors.

    The partition count is about half the square root of the row count. A router creates at most one partition per 32
    sampled rows, so for a large table each partition is split again by a second-level router.

    A row is excluded if its id is null, or if its vector is null, is all zeros, contains a null or non-finite value,
    or does not have the most common dimension. Dimension mismatches are counted in a warning, as they suggest a second
    embedding model. Rows are deduplicated by id, keeping the smallest vector.
    """
    vectors = stored(_clean_embeddings(embeddings))
    dimension_counts = vectors.groupBy(size("vector").alias("length")).count()
    dimensions, num_vectors = dimension_counts.orderBy(
        desc("count"), "length"
    ).first() or (1, 0)
    if num_excluded := vectors.count() - num_vectors:
        log.warning(
            "Left out %d vectors whose length is not %d.", num_excluded, dimensions
        )
    vectors = vectors.where(size("vector") == dimensions)
    sample = (
        lists_to_matrix(_sample_vectors(vectors, num_vectors, sample_size)["vector"])
        if num_vectors
        else np.zeros((1, dimensions))
    )
    levels = int(math.log2(num_vectors / 2 + 1) / 2)
    max_levels = max(int(math.log2(sample_size / _MIN_PARTITION_SAMPLES)), 0)
    router = RouterTree(fit_router(sample, min(levels, max_levels), seed))
    rows = _assign_partitions(vectors, router)
    if levels > max_levels:
        router = router._replace(
            branches=_train_partition_routers(
                rows, router, min(levels - max_levels, max_levels), sample_size, seed
            )
        )
        rows = _assign_partitions(vectors, router)
    return VectorIndex(rows, router, _partition_sizes(rows, router))


def search(
    index: VectorIndex, queries: DataFrame, k: int = 10, probes: int | None = None
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries are rows of ``vec_id`` and ``embedding``, filtered and deduplicated like indexed rows. ``score`` is the
    Euclidean distance in double precision, with ties broken by the smaller id. A query never matches the row with its
    own id, and gets fewer than ``k`` results only if the index has no more. Each query searches at least ``probes``
    partitions, which defaults to the result of :func:`calibrate_probes`.
    """
    router, sizes = index.router, index.sizes
    queries = stored(
        _clean_embeddings(queries).where(size("vector") == len(router.root.centre))
    )
    probes = probes or calibrate_probes(index, queries, k)
    route_udf = arrow_udf(
        lambda batch: _select_probe_partitions(
            router, sizes, probes, k, lists_to_matrix(batch)
        ),
        "array<int>",
    )
    routed_queries = stored(queries.withColumn("route", route_udf("vector")))
    routed_queries = routed_queries.select(
        "vec_id", "vector", explode("route").alias("partition")
    )

    # Salt both sides so that each group pairs a bounded block of a partition's queries with a bounded shard of its rows.
    shard_counts = np.ceil(sizes / np.clip(1.5 * sizes.mean(), 1, BLOCK_ROWS))
    block_counts = np.ceil(_partition_sizes(routed_queries, router) / BLOCK_ROWS)
    salted_queries = routed_queries.withColumn(
        "block", _hash_salt(block_counts)
    ).withColumn("shard", _explode_salts(shard_counts))
    salted_index = index.rows.withColumn("shard", _hash_salt(shard_counts)).withColumn(
        "block", _explode_salts(block_counts)
    )
    group_keys = ["partition", "shard", "block"]
    cogrouped = salted_queries.groupBy(*group_keys).cogroup(
        salted_index.groupBy(*group_keys)
    )
    neighbours = cogrouped.applyInArrow(
        lambda query_block, candidates: nearest(query_block, candidates, k),
        _NEIGHBOUR_SCHEMA,
    )
    return _best(neighbours, k).select("query_id", "rank", "vec_id", "score")


def calibrate_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = RECALL,
    sample_size: int = CALIBRATION_QUERIES,
) -> int:
    """Return the smallest probe count that reaches the target ``recall`` on a sample of the queries.

    The ground truth comes from comparing at most ``sample_size`` queries with every indexed row.
    """
    sample = _sample_vectors(queries, queries.count(), sample_size)
    ground_truth = _best(
        index.rows.mapInArrow(partial(_scan, sample, k), _NEIGHBOUR_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return 1
    partition_ranks = np.argsort(
        index.router.ranking(lists_to_matrix(sample["vector"])), axis=1
    )
    required_probes = (
        1
        + partition_ranks[
            sample["vec_id"].to_numpy().searchsorted(ground_truth["query_id"]),
            ground_truth["partition"].to_numpy(),
        ]
    )
    probes = int(np.quantile(required_probes, recall, method="inverted_cdf"))
    log.info(
        "Probing %d of %d partitions has a recall of %.3f.",
        probes,
        len(index.sizes),
        np.mean(required_probes <= probes),
    )
    return probes


def nearest(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the exact ``k`` nearest candidates for each query.

    A matrix product prunes candidates that are farther than the k-th even after allowing for rounding error. Exact
    distances are computed from vector differences only for the rest.
    """
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(candidates):
        query_vectors = lists_to_matrix(queries["vector"])
        vectors = lists_to_matrix(candidates["vector"])
        block_size = max(_MAX_BLOCK_ELEMENTS // len(candidate_ids), 1)
        for start in range(0, len(query_vectors), block_size):
            block = slice(start, start + block_size)
            rows, columns = _top_k_candidates(
                query_vectors[block],
                vectors,
                query_ids[block, None] == candidate_ids,
                k,
            )
            num_chunks = len(rows) * query_vectors.shape[1] // _MAX_BLOCK_ELEMENTS + 1
            pairs = np.array_split(
                np.stack([rows + start, columns]), num_chunks, axis=1
            )
            distances = np.concatenate(
                [
                    np.linalg.norm(query_vectors[a] - vectors[b], axis=1)
                    for a, b in pairs
                ]
            )
            order = np.lexsort((candidate_ids[columns], distances, rows))[
                np.arange(len(rows)) - rows.searchsorted(rows) < k
            ]
            results.append((rows[order] + start, columns[order], distances[order]))
    rows, columns, distances = map(np.concatenate, zip(*results))
    partitions = candidates["partition"].take(columns)
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": candidate_ids[columns],
            "score": distances,
            "partition": partitions,
        }
    )


def _top_k_candidates(
    query_vectors: np.ndarray, vectors: np.ndarray, exclude_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore", invalid="ignore"):
        sq_norms = np.einsum("ij,ij->i", query_vectors, query_vectors)[
            :, None
        ] + np.einsum("ij,ij->i", vectors, vectors)
        sq_distances = sq_norms - 2 * query_vectors @ vectors.T
        max_error = 4 * (query_vectors.shape[1] + 2) * np.finfo(float).eps * sq_norms
        kth = min(k, len(vectors)) - 1
        upper_bounds = np.partition(
            np.where(exclude_mask, np.inf, sq_distances + max_error), kth, axis=1
        )[:, [kth]]
        return np.nonzero(~(exclude_mask | (sq_distances - max_error > upper_bounds)))


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    vectors = vectors.where(
        isnotnull("vec_id") & is_finite & exists("vector", lambda x: x != 0)
    )
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _sample_vectors(vectors: DataFrame, num_vectors: int, sample_size: int) -> pa.Table:
    """Sample at most ``sample_size`` vectors, sorted by id. Pre-filtering keeps the sort input small."""
    prefiltered = vectors.where(uniform("vec_id") * num_vectors < 2 * sample_size + 100)
    return (
        prefiltered.orderBy(uniform("vec_id"), "vec_id")
        .limit(sample_size)
        .toArrow()
        .sort_by("vec_id")
    )


def _partition_sizes(rows: DataFrame, router: RouterTree) -> np.ndarray:
    counts = dict(rows.groupBy("partition").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(router.partitions)]
    )


def _assign_partitions(vectors: DataFrame, router: RouterTree) -> DataFrame:
    partition_udf = arrow_udf(
        lambda batch: pa.array(router.likeliest(lists_to_matrix(batch))), "int"
    )
    return stored(vectors.withColumn("partition", partition_udf("vector")))


def _train_partition_routers(
    rows: DataFrame, router: RouterTree, levels: int, sample_size: int, seed: int
) -> list[Router]:
    """Train one router per partition on the executors, using a bounded sample of that partition's rows."""

    def train_branch(group: pa.Table) -> pa.Table:
        branch = fit_router(
            lists_to_matrix(group.sort_by("draw")["vector"][:sample_size]), levels, seed
        )
        arrays = {name: [np.ravel(values)] for name, values in branch._asdict().items()}
        return pa.table({"partition": group["partition"][:1], **arrays})

    with_sample_key = rows.withColumn(
        "draw", uniform("vec_id") * _count_for_partition(_partition_sizes(rows, router))
    )
    schema = ", ".join(
        ["partition int", *(f"{name} array<double>" for name in Router._fields)]
    )
    trained = (
        with_sample_key.where(col("draw") < sample_size)
        .groupBy("partition")
        .applyInArrow(train_branch, schema)
        .toArrow()
    )
    # Empty partitions keep an untrained placeholder router.
    branches = [fit_router(router.root.centre[None], levels)] * router.partitions
    for partition, *arrays in zip(*trained.columns):
        centre, (scale,), weights, bias = (array.values.to_numpy() for array in arrays)
        branches[partition.as_py()] = Router(
            centre, scale, weights.reshape(len(centre), -1), bias
        )
    return branches


def _select_probe_partitions(
    router: RouterTree, sizes: np.ndarray, probes: int, k: int, vectors: np.ndarray
) -> pa.Array:
    """Select each vector's top ``probes`` partitions, adding more until they contain ``k`` rows besides its own."""
    routes = []
    block_size = max(_MAX_BLOCK_ELEMENTS // len(sizes), 1)
    for start in range(0, len(vectors), block_size):
        ranking = router.ranking(vectors[start : start + block_size])
        required_probes = np.maximum(
            (np.cumsum(sizes[ranking], axis=1) <= k).sum(axis=1) + 1, probes
        )
        routes += [row[:count].copy() for row, count in zip(ranking, required_probes)]
    return pa.array(routes, pa.list_(pa.int32()))


def _count_for_partition(counts: np.ndarray) -> Column:
    return lit(np.maximum(counts, 1).astype(np.int64))[col("partition")]


def _hash_salt(counts: np.ndarray) -> Column:
    return pmod(xxhash64("vec_id", "partition"), _count_for_partition(counts))


def _explode_salts(counts: np.ndarray) -> Column:
    return explode(sequence(lit(0), _count_for_partition(counts) - 1))


def _scan(
    queries: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from nearest(queries, pa.table(batch), k).to_batches()


def _best(neighbours: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` neighbours per query. Spark applies the limit in every task before the shuffle."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return neighbours.withColumn("rank", rank).where(col("rank") <= k)
