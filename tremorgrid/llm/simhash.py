"""Near-duplicate detection using SimHash and exact, tiled Hamming distance comparisons.

A tile holds distinct fingerprints with the same population count. Two tiles are compared exhaustively with XOR and
popcount in NumPy. Tile pairs whose population counts differ by more than the radius cannot contain a match and are
skipped.

That pruning alone would still compare almost half of all pairs, so tiles are built within shards of bounded size.
Fingerprints within the radius agree on whole groups of bits, which serve as blocking keys. Hash partitioning once per
combination of groups co-locates every matching pair in at least one shard and keeps the work linear in corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tremorgrid.execution import materialize, pickle_by_value, stored
from tremorgrid.llm.blocks import split_text, apply_text_udf
from tremorgrid.llm.corpus import (
    document_key,
    to_keyed_rows,
    skew_join,
    left_join_sparse,
)
from tremorgrid.operators.components import connected_components, local_components
from tremorgrid.operators.joins import Lookup

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
SHARD_SIZE = 16_384
TILE_SIZE = 2048
_SEED = 42
_MAX_PAIRS_PER_BLOCK = 1 << 16
_TILE_KEYS = ["shard", "ones", "tile"]


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of ``text`` as a signed bigint.

    A-Z are lowercased, words are split on ASCII whitespace, and every shingle is hashed with XXH64, including
    duplicates. A bit is set if it is set in more than half of the hashes. A text with fewer than ``shingle_words``
    words is a single shingle. A null text or one without words has fingerprint zero.
    """
    return apply_text_udf(
        lambda texts: [_fingerprint_text(text, shingle_words) for text in texts],
        "bigint",
    )


def find_near_duplicate_clusters(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Return ``doc_id``, the :func:`simhash` ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints are connected if they differ in at most ``radius`` bits, and ``component_id`` is the smallest id in the
    connected component. Texts without words are clustered like any other. Duplicate rows get the same result. Rows with
    a null id are included, and ``component_id`` is null only if every id in the cluster is null.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    members = _cluster_fingerprints(fingerprints, radius)
    with_representatives = skew_join(
        members.drop("leader"), _cluster_representatives(members), ["component"]
    ).drop("component")
    clusters = skew_join(fingerprints, with_representatives, ["fingerprint"])
    return clusters.select(
        "doc.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per cluster from :func:`find_near_duplicate_clusters`.

    All columns are preserved. Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    representatives = _cluster_representatives(
        _cluster_fingerprints(fingerprints, radius)
    ).selectExpr("leader AS doc", "true AS leads")
    dedup_flags = (
        fingerprints.select("doc")
        .unionByName(representatives, allowMissingColumns=True)
        .groupBy("doc")
    )
    dedup_flags = dedup_flags.agg(
        expr("count(leads) > 0 AS stays"),
        expr("count_if(leads IS NULL) > 1 AS is_repeated"),
    )
    duplicates = stored(
        dedup_flags.where("is_repeated OR NOT stays").select("doc", "stays")
    )
    rows = left_join_sparse(to_keyed_rows(documents), duplicates, "doc")
    deduplicated = rows.where("stays IS NULL")
    # Deduplicating rows with the same key requires another scan of the texts, so skip it when there are none.
    if not duplicates.where("stays").isEmpty():
        deduplicated = deduplicated.union(rows.where("stays").dropDuplicates(["doc"]))
    return deduplicated.select("row.*")


def fingerprint_links(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    shard_size: int = SHARD_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as the graph of all pairs within ``radius``.

    The fingerprints must be distinct and materialized. Each tile pair emits only a spanning forest of its matches, so
    dense clusters produce few edges.
    """
    num_shards = max(math.ceil(fingerprints.count() / shard_size), 1)
    shard_ids = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(lit(mask))), lit(num_shards))
        + mask_index * num_shards
        for mask_index, mask in enumerate(blocking_masks(radius, num_shards))
    ]
    sharded = fingerprints.select(
        "fingerprint",
        explode(array(*shard_ids)).alias("shard"),
        bit_count("fingerprint").alias("ones"),
    )
    tile_counts = sharded.groupBy("shard", "ones").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    multi_tile_groups = Lookup.of(tile_counts.where("tiles > 1"))

    def with_tile(df: DataFrame, tile_expr: str) -> DataFrame:
        return (
            multi_tile_groups.join(df, ["shard", "ones"], "left")
            .fillna({"tiles": 1})
            .withColumn("tile", expr(tile_expr))
        )

    members = with_tile(sharded, "pmod(xxhash64(fingerprint, shard), tiles)")
    tiles = materialize(
        members.groupBy(*_TILE_KEYS).agg(collect_list("fingerprint").alias("members"))
    )
    probe_tiles = tiles.selectExpr(
        "shard",
        "members AS visitors",
        "struct(ones, tile) AS home",
        f"explode(sequence(ones, ones + {radius})) AS ones",
    )
    probes = with_tile(probe_tiles, "explode(sequence(0L, tiles - 1))").where(
        "home <= struct(ones, tile)"
    )
    tile_pairs = probes.join(tiles.hint("merge"), _TILE_KEYS).select(
        "visitors", "members"
    )
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, radius, pickle_by_value(local_components)),
        "a bigint, b bigint",
    )


def blocking_masks(radius: int, num_shards: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    When the bits are split into ``radius + k`` groups, at least ``k`` groups must match. ``k`` is increased until each
    mask has enough bits to distribute fingerprints evenly across the shards.
    """
    if not 0 <= radius < 32:
        raise ValueError("The radius must be between 0 and 31 bits.")
    groups_per_mask = 1
    while 64 * groups_per_mask / (radius + groups_per_mask) < math.log2(num_shards) + 2:
        groups_per_mask += 1
    bit_groups = np.array_split(np.int64(1) << np.arange(64), radius + groups_per_mask)
    return [
        int(np.bitwise_or.reduce(np.concatenate(subset)))
        for subset in combinations(bit_groups, groups_per_mask)
    ]


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        documents.select(document_key(), simhash(shingle_words).alias("fingerprint"))
    )


def _cluster_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``component`` and its own smallest document key as ``leader``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(_representative_key("doc"))
    )
    components = connected_components(
        fingerprint_links(distinct, radius)
    ).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(components.hint("merge"), "fingerprint", "left")
    return materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )


def _cluster_representatives(members: DataFrame) -> DataFrame:
    """Return each ``component`` with the smallest document key in the whole cluster as ``leader``."""
    return materialize(members.groupBy("component").agg(_representative_key("leader")))


def _representative_key(key: str) -> Column:
    return expr(f"min_by({key}, struct({key}.doc_id IS NULL, {key})) AS leader")


def _fingerprint_text(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
        )
        bit_counts += np.unpackbits(digests).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        num_shingles += len(digests) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text, as one iterator per chunk."""
    words, num_words = [], 0
    for chunk in split_text(text):
        chunk_words = chunk.lower().split()
        words = words[max(len(words) - width + 1, 0) :] + chunk_words
        num_words += len(chunk_words)
        yield map(b" ".join, zip(*[words[offset:] for offset in range(width)]))
    if 0 < num_words < width:
        yield iter([b" ".join(words)])


def _compare_tiles(
    radius: int, components, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for probe_tile, target_tile in zip(batch["visitors"], batch["members"]):
            nodes, roots = components(
                _find_pairs_within_radius(
                    probe_tile.values.to_numpy(), target_tile.values.to_numpy(), radius
                )
            )
            if len(nodes):
                yield pa.record_batch(
                    {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
                )


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return all pairs of unequal fingerprints within ``radius`` as an array of shape ``(2, n)``."""
    match_indices = []
    block_size = max(_MAX_PAIRS_PER_BLOCK // len(right), 1)
    for start in range(0, len(left), block_size):
        distances = np.bitwise_count(
            (left[start : start + block_size, None] ^ right).view(np.uint64)
        )
        match_indices.append(np.flatnonzero(distances <= radius) + start * len(right))
    rows, columns = np.divmod(np.concatenate(match_indices), len(right))
    return np.stack([left[rows], right[columns]])[:, left[rows] != right[columns]]
