"""Tests that periodic run detection matches a brute-force search over every period and word position."""

from __future__ import annotations

import random
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, generate_text
from tests.support import collect_rows
from tremorgrid.llm.periodic_runs import (
    collapse_runs,
    find_periodic_runs,
    find_sequence_runs,
)
from tremorgrid.llm.suffix_trees import LongestCommonExtension, build_suffix_tree

SEQUENCE_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=6), st.integers(1, 5)), max_size=6
).map(
    lambda segments: [
        symbol for pattern, repeats in segments for symbol in pattern * repeats
    ]
)


def brute_force_runs(words: list, min_length: int) -> list[tuple]:
    symbols = np.array([words.index(word) for word in words])
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        ).tolist()
        for start, end in zip(boundaries[::2], boundaries[1::2]):
            if end - start + period >= max(min_length, 2 * period):
                periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force_collapse(words: list[bytes], runs: list[tuple]) -> str:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return b" ".join(
        word for pos, word in enumerate(words) if pos not in dropped
    ).decode()


def findings(df) -> list[tuple]:
    return [
        (row.doc_id, row.n_words, list(map(tuple, row.runs)), row.collapsed)
        for row in df.collect()
    ]


@settings(deadline=None, database=None)
@given(SEQUENCE_STRATEGY.filter(len))
def test_lce_lengths_and_ranks_match_naive_suffix_comparison(symbols):
    lce = LongestCommonExtension(symbols)
    starts = range(len(symbols) + 1)
    pairs = list(combinations(starts, 2))
    assert lce.lengths(*np.array(pairs).T).tolist() == [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairs
    ]
    assert lce.ranks.argsort().tolist() == sorted(
        starts, key=lambda start: symbols[start:]
    )
    assert all(
        len(children) > 1 for children in build_suffix_tree([*symbols, -1]).children
    )


def test_all_short_binary_sequences():
    for symbols in (
        list(bits) for length in range(11) for bits in product([0, 1], repeat=length)
    ):
        assert list(
            map(tuple, find_sequence_runs(symbols, 1).tolist())
        ) == brute_force_runs(symbols, 1)


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCE_STRATEGY, st.integers(1, 14))
def test_repetitive_sequences(symbols, min_length):
    assert list(
        map(tuple, find_sequence_runs(symbols, min_length).tolist())
    ) == brute_force_runs(symbols, min_length)


def test_length_thresholds_and_overlapping_and_nested_runs(spark):
    texts = [
        "a " * 11,
        "a\t" * 12,
        "x " + "a b c d e f " * 2,
        "a b c d e f g a b c d e f",
        "A a " * 6 + "a " * 11,
    ]
    texts += [("a " * 12 + "b ") * 2, "a\xa0" * 30]
    assert findings(find_periodic_runs(documents(spark, texts))) == [
        (0, 11, [], texts[0].strip()),
        (1, 12, [(0, 12, 1)], "a"),
        (2, 13, [(1, 12, 6)], "x a b c d e f"),
        (3, 13, [], texts[3]),
        (4, 23, [(0, 12, 2), (11, 12, 1)], "A a"),
        (5, 26, [(0, 12, 1), (0, 26, 13), (13, 12, 1)], "a b"),
        (6, 1, [], texts[6]),
    ]


def test_document_runs_match_brute_force(spark):
    rng, fibonacci = random.Random(1), ["a ", "a b "]
    while len(fibonacci) < 12:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])

    def generate_segment() -> str:
        return (
            generate_text(rng.randrange(9), rng.randint(1, 14), "fr")
            + rng.choice(" \n\v")
        ) * rng.randint(1, 4)

    texts = [
        fibonacci[-1],
        *(
            "".join(generate_segment() for _ in range(rng.randint(1, 6)))
            for _ in range(200)
        ),
    ]
    for min_words in (3, 12):
        expected = []
        for doc_id, words in enumerate(text.encode().split() for text in texts):
            runs = brute_force_runs(words, min_words)
            expected.append(
                (doc_id, len(words), runs, brute_force_collapse(words, runs))
            )
        assert (
            findings(find_periodic_runs(documents(spark, texts), min_words)) == expected
        )


def test_handles_edge_case_rows_and_long_texts_without_truncation(spark):
    repeated_text = " ".join(map(str, range(60_000)))
    rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (4, "ha " * 200_000),
        (4, "ha " * 200_000),
        (5, f"{repeated_text} {repeated_text} end"),
    ]
    assert findings(find_periodic_runs(documents(spark, rows))) == [
        *[(doc_id, 0, [], "") for doc_id in (1, 2, None)],
        *[(4, 200_000, [(0, 200_000, 1)], "ha")] * 2,
        (5, 120_001, [(0, 120_000, 60_000)], f"{repeated_text} end"),
    ]
    assert find_periodic_runs(documents(spark, [])).isEmpty()


def test_collapse_runs_preserves_other_texts_and_columns(spark):
    texts = ["two\n\nlines ", None]
    collapsed_df = collapse_runs(
        documents(spark, [*texts, "so " + "on and " * 9 + "on"])
    )
    assert collect_rows(collapsed_df) == collect_rows(
        documents(spark, [*texts, "so on and"])
    )
