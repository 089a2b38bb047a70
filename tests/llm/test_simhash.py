"""Tests that SimHash fingerprints and near-duplicate clusters match a brute-force, all-pairs reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import write_data_dir, documents, generate_text
from tests.support import assert_same_rows, collect_rows
from tremorgrid.llm.queries import simhash_dedup
from tremorgrid.llm.simhash import (
    blocking_masks,
    drop_near_duplicates,
    fingerprint_links,
    find_near_duplicate_clusters,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_clusters_match_brute_force(cluster, tmp_path):
    base_words = generate_text(1, 900).split()
    truncated_texts = [" ".join(base_words[8 * step :]) for step in range(40)]
    edge_cases = [
        None,
        "",
        " \t\n",
        "one",
        "Two Words",
        "two\x0bwords",
        "Éa b c",
        "éa b c",
        "a\xa0b c d",
        "a a a a a b",
    ]
    texts = [
        *truncated_texts,
        *edge_cases,
        generate_text(2, 70_000),
        "x" + " " * 300_000 + "y",
        *[generate_text(3, 50)] * 25,
    ]
    fingerprints = list(map(fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    cluster_ids = brute_force_connected_components(range(len(texts)), edges)
    assert any(
        (fingerprints[node] ^ fingerprints[cluster_id]).bit_count() > 3
        for node, cluster_id in cluster_ids.items()
    )
    expected = [
        (node, f"{fingerprints[node]:016x}", cluster_id)
        for node, cluster_id in cluster_ids.items()
    ]
    assert_same_rows(simhash_dedup(cluster, write_data_dir(tmp_path, texts)), expected)


def test_small_tiles_and_shards_preserve_connectivity_under_skew(cluster):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for centre in centres * 4 + centres[:1] * 300
    }
    signed = {value: value - (value >> 63 << 64) for value in fingerprints}
    expected_edges = [
        (signed[a], signed[b])
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 3
    ]
    fingerprints_df = cluster.createDataFrame(
        [(value,) for value in signed.values()], "fingerprint bigint"
    )
    edges = collect_rows(
        fingerprint_links(fingerprints_df, shard_size=100, tile_size=8)
    )
    assert brute_force_connected_components(
        signed.values(), edges
    ) == brute_force_connected_components(signed.values(), expected_edges)


@pytest.mark.parametrize("shards", [1, 100_000, 50_000_000])
def test_blocking_masks_tolerate_any_three_bit_difference(shards):
    masks = blocking_masks(3, shards)
    assert all(
        any(not mask & sum(1 << bit for bit in bits) for mask in masks)
        for bits in combinations(range(64), 3)
    )
    assert min((mask % 2**64).bit_count() for mask in masks) >= np.log2(shards)


def test_keeps_exactly_one_row_per_cluster(spark):
    text = generate_text(5, 80)
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (6, text.upper()),
        (7, None),
        (8, ""),
        (None, "alone"),
        (6, "other"),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(4, text), (7, None), (None, "alone"), (6, "other")],
    )


def test_texts_are_not_sorted_or_broadcast_when_rows_are_distinct(spark, capsys):
    text = generate_text(5, 80)
    deduplicated_df = drop_near_duplicates(documents(spark, [text, text, "other"]))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2]
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan and "ShuffledHashJoin" in plan
    # Only the prefilter is broadcast, and its size is bounded.
    assert all(
        "[_page#" in line
        for line in plan.splitlines()
        if "Broadcast" in line and "Join" in line
    )


def test_empty_input(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).isEmpty()
