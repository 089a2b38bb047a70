"""Tests that removed bytes and shared passages match a brute-force sliding-window count, regardless of sharding."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import write_data_dir, documents, generate_text
from tests.support import assert_same_rows
from tremorgrid.llm.external_memory import Workspace
from tremorgrid.llm.queries import substring_dedup
from tremorgrid.llm.substring_dedup import ShardingConfig, remove_repeated_substrings


def mask_to_spans(mask: np.ndarray) -> list[dict]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - width + 1):
            if counts[text[start : start + width]] > 1:
                removed_mask[start : start + width] = True
        results.append(
            (
                doc_id,
                len(text),
                mask_to_spans(removed_mask),
                np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


def brute_force_passages(rows: list[tuple], width: int) -> list[list[dict]]:
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    rows_by_ngram = defaultdict(set)
    results = []
    for row, words in zip(rows, texts):
        for start in range(len(words) - width + 1):
            rows_by_ngram[words[start : start + width]].add(row)
    for words in texts:
        shared_mask = np.zeros(len(words), bool)
        for start in range(len(words) - width + 1):
            shared_mask[start : start + width] |= (
                len(rows_by_ngram[words[start : start + width]]) > 1
            )
        results.append(mask_to_spans(shared_mask))
    return results


def test_production_width_matches_brute_force(cluster, tmp_path):
    long_text = generate_text(1, 24_000, "fr")
    passage = generate_text(2, 200)
    other_passage = generate_text(3, 200)
    texts = [
        *[
            None,
            "",
            "short",
            "short",
            "a" * 400,
            "b" * 401,
            "xy" * 20_000,
            long_text,
            long_text[7000:9000],
            long_text[-500:],
        ],
        *[
            f"<{passage[:399]}>",
            f"({passage[:399]})",
            f"é{other_passage[:400]}é",
            f"©{other_passage[:400]}è",
        ],
        *[
            passage[500:750],
            passage[750:1000],
            passage[500:1000],
            generate_text(4, 90) + "|" + generate_text(4, 90),
        ],
        *[generate_text(5, 400).replace("the", "THE", n_edits) for n_edits in range(4)],
    ]
    rows = [
        *enumerate(texts),
        *[(50, generate_text(6, 100))] * 2,
        (None, generate_text(7, 100)),
        (None, generate_text(7, 90)),
        (50, "other"),
    ]
    expected = []
    for (doc_id, size, spans, kept_bytes), passages in zip(
        brute_force_dedup(rows, 400), brute_force_passages(rows, 51)
    ):
        n_removed = size - len(kept_bytes)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        text = kept_bytes.decode(errors="replace")
        passage_fields = (
            bool(passages),
            sum(span["end"] - span["start"] for span in passages),
            passages,
        )
        expected.append(
            (
                doc_id,
                size,
                n_removed,
                len(spans),
                digest,
                n_removed / max(size, 1),
                spans,
                text,
                *passage_fields,
            )
        )
    assert_same_rows(substring_dedup(cluster, write_data_dir(tmp_path, rows)), expected)


@pytest.mark.parametrize(
    ("width", "sharding"),
    [
        pytest.param(
            25,
            ShardingConfig(family=2, crowd=6, shard_bytes=2000),
            id="crowded anchors are refined",
        ),
        pytest.param(
            12,
            ShardingConfig(max_shards=1, workspace=Workspace(2000, 256)),
            id="one shard on disk",
        ),
        pytest.param(1, ShardingConfig(), id="single bytes"),
    ],
)
def test_dedup_matches_brute_force_across_sharding_configs(cluster, width, sharding):
    rng = random.Random(8)
    passages = [generate_text(seed, rng.randint(1, 12)) for seed in range(25)] + [
        generate_text(99, 20)
    ] * 12
    rows = [
        (doc_id, rng.choice(" .,Z").join(rng.choices(passages, k=3)))
        for doc_id in range(45)
    ] + [(45, "Q")]
    assert_same_rows(
        remove_repeated_substrings(documents(cluster, rows), width, sharding),
        brute_force_dedup(rows, width),
    )


def test_detects_passages_of_short_words_regardless_of_whitespace(cluster):
    def make_words(prefix: str, count: int, separator: str = " ") -> str:
        return separator.join(f"{prefix}{i}" for i in range(count))

    expected = {
        (1, f"one two {make_words('a', 51)} three"): [(2, 53)],
        (2, make_words("a", 51, " \r\n") + f" four {make_words('a', 51)}"): [
            (0, 51),
            (52, 103),
        ],
        (3, f"five {make_words('b', 50)} six"): [],
        (4, f"seven {make_words('b', 50)} eight"): [],
        (5, f"{make_words('c', 60)} nine " * 3): [],
        (6, make_words("A", 51)): [],
        (None, make_words("d", 52)): [(0, 51)],
        (None, make_words("d", 51)): [(0, 51)],
        (7, make_words("e", 51)): [],
    }
    rows = [*expected, (7, make_words("e", 51))]
    passages = [
        (row[0], [{"start": start, "end": end} for start, end in expected[row]])
        for row in rows
    ]
    result_df = remove_repeated_substrings(documents(cluster, rows), passage_words=51)
    assert_same_rows(result_df.select("doc_id", "passages"), passages)
    assert_same_rows(result_df.where("size(spans) > 0").select("doc_id"), [(5,)])


@pytest.mark.parametrize(
    ("width", "sharding"),
    [
        pytest.param(
            9,
            ShardingConfig(family=2, crowd=6, shard_bytes=2000),
            id="crowded anchors are refined",
        ),
        pytest.param(
            4,
            ShardingConfig(family=0, max_shards=1, workspace=Workspace(2000, 256)),
            id="one shard on disk",
        ),
    ],
)
def test_passages_match_brute_force_across_sharding_configs(cluster, width, sharding):
    rng, rows = random.Random(9), []
    shared_passages = [
        generate_text(seed, rng.randint(1, 14)) for seed in range(30)
    ] + [generate_text(99, 20)] * 12
    for doc_id in range(45):
        # Many documents also contain internal repeats that surround a few words shared with other documents.
        doc_passage = f"{generate_text(100 + doc_id, 10)} {generate_text(99, 3)} {generate_text(200 + doc_id, 10)}"
        segments = rng.choices(shared_passages, k=2) + [doc_passage] * rng.randint(0, 3)
        rows.append(
            (
                doc_id,
                rng.choice([" ", "\n", "\t "]).join(
                    rng.sample(segments, len(segments))
                ),
            )
        )
    rows += rows[:2]
    expected = [
        (*row, spans)
        for row, spans in zip(
            brute_force_dedup(rows, 60), brute_force_passages(rows, width)
        )
    ]
    assert_same_rows(
        remove_repeated_substrings(documents(cluster, rows), 60, sharding, width),
        expected,
    )


def test_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, []), passage_words=51).isEmpty()
