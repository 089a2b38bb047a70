"""Tests that nearest-neighbour search meets its recall target against brute force and returns exact distances."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows
from tremorgrid.llm.graph_partitions import partition_graph, build_knn_graph
from tremorgrid.llm.neighbours import build_index, search
from tremorgrid.llm.queries import nearest_neighbours


def make_embeddings_table(rows) -> pa.Table:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def embeddings(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(make_embeddings_table(rows)))


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return (
        rng.normal(0, 4, (16, 12))[np.arange(count) % 16] + rng.normal(size=(count, 12))
    ).astype(np.float32)


def compute_recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range
) -> float:
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and sorted(zip(scores, ids)) == list(
            zip(distances[list(ids)], ids)
        )
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / len(results)


def test_recall_on_unclustered_vectors_with_one_third_identical(cluster, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(4500, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    pq.write_table(
        make_embeddings_table(enumerate(vectors)), tmp_path / "embeddings.parquet"
    )
    assert (
        compute_recall(
            collect_rows(nearest_neighbours(cluster, str(tmp_path))),
            vectors,
            range(0, 4500, 100),
        )
        >= 0.9
    )


@pytest.mark.parametrize(("sample_size", "branches"), [(1500, 0), (500, 8)])
def test_recall_on_clustered_vectors_with_few_probes(spark, sample_size, branches):
    vectors = make_clustered_vectors(4000)
    input_df = embeddings(spark, enumerate(vectors))
    index = build_index(input_df, sample_size)
    assert (
        len(index.sizes) == 32
        and index.sizes.sum() == 4000
        and len(index.router.branches) == branches
    )
    assert (
        compute_recall(
            collect_rows(search(index, input_df.where("vec_id % 20 = 0"), probes=4)),
            vectors,
            range(0, 4000, 20),
        )
        >= 0.9
    )


def test_graph_partitions_are_balanced_with_small_edge_cut():
    neighbours = build_knn_graph(make_clustered_vectors(1001), 10)
    partition_ids = partition_graph(neighbours, levels=3)
    assert (
        set(np.bincount(partition_ids)) == {125, 126}
        and np.mean(partition_ids[neighbours] != partition_ids[:, None]) < 0.1
    )


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark, caplog):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 1], [1, 1, 1]]
    valid_vector_rows = [
        (0, [1, 0]),
        (5, [1, 2]),
        (3, [1, -2]),
        (3, [1, -2]),
        (9, [2.0**100, 0]),
        (None, [1, 0]),
    ]
    input_df = embeddings(
        spark, [*valid_vector_rows, *zip(range(100, 800, 100), invalid_vectors)]
    )
    result_df = search(build_index(input_df), input_df.where("vec_id % 100 = 0"))
    assert_same_rows(result_df, [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 9, 2.0**100)])
    assert "Left out 1 vectors whose length is not 2." in caplog.messages


def test_empty_index(spark):
    assert search(
        build_index(embeddings(spark, [])), embeddings(spark, [(0, [1])])
    ).isEmpty()
