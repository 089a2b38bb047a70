"""Detecting and collapsing periodic repetition in text, such as that produced by looping generators and scrapers.

A *run* is a maximal span of words that repeats at least twice with some smallest period. Under one of two opposite
word orderings, one period of the run is the longest Lyndon word at its position (Bannai et al., 2017), so there are
only two candidates per position. Each candidate is extended forwards using the suffix tree of the text and backwards
using that of the reversed text, and is a run if it then covers two periods.

Documents are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from functools import partial
from itertools import compress, islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from tremorgrid.llm.blocks import apply_text_udf
from tremorgrid.llm.corpus import evaluate_once, doc_id
from tremorgrid.llm.suffix_trees import LongestCommonExtension

MIN_WORDS = 12
_RUN_ANALYSIS_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"


def find_periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, all ``runs`` of at least ``min_words``, and the ``collapsed`` text.

    Words are split on ASCII whitespace, compared without normalisation and indexed from 0. Runs have a ``start``, a
    ``length`` and a ``period``, may overlap or nest, and are sorted by start, then period. The collapsed text omits
    every word that lies in a run after its first period, and joins the remaining words with single spaces.

    Null text is treated as empty, and empty text has no words or runs. Rows are processed independently, so null and
    duplicate ids pass through. Each text is processed whole; its suffix trees temporarily use about 400 bytes per word.
    """
    analysed = documents.select(
        doc_id(), _run_analysis_column(min_words).alias("found")
    )
    return analysed.selectExpr(
        "doc_id", "found.n_words", "found.runs", "string(found.collapsed) AS collapsed"
    )


def collapse_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Collapse ``text`` as in :func:`find_periodic_runs`, keeping all rows and columns. Text without runs is unchanged."""
    rows = documents.select(
        struct("*").alias("row"), _run_analysis_column(min_words).alias("found")
    )
    text = expr("if(size(found.runs) > 0, string(found.collapsed), row.text)")
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")


def find_sequence_runs(symbols: list[int], min_length: int) -> np.ndarray:
    """Return (start, length, period) for each run in a sequence of nonnegative symbols, sorted by start and period."""
    forward_lce = LongestCommonExtension(symbols)
    starts = np.tile(np.arange(len(symbols) + 1), 2)
    ends = np.array(
        _lyndon_ends(forward_lce.ranks.tolist())
        + _lyndon_ends((-forward_lce.ranks).tolist())
    )
    starts = starts[ends <= len(symbols)]
    ends = ends[ends <= len(symbols)]
    forward_lengths = forward_lce.lengths(starts, ends)
    del forward_lce
    backward_lengths = LongestCommonExtension(symbols[::-1]).lengths(
        len(symbols) - starts, len(symbols) - ends
    )
    periods = ends - starts
    lengths = backward_lengths + periods + forward_lengths
    runs = np.column_stack([starts - backward_lengths, periods, lengths])[
        lengths >= np.maximum(2 * periods, min_length)
    ]
    # Deduplicate, because each period of a run yields a candidate for the same run.
    return np.unique(runs, axis=0)[:, [0, 2, 1]]


def _run_analysis_column(min_words: int) -> Column:
    if min_words < 1:
        raise ValueError("A run needs at least one word.")
    return evaluate_once(
        apply_text_udf(partial(_analyse_texts, min_words), _RUN_ANALYSIS_SCHEMA)
    )


def _analyse_texts(min_words: int, texts: list[bytes]) -> list[tuple]:
    results = []
    for words in map(bytes.split, texts):
        runs, retained_words = [], words
        # A run equals itself shifted by one period, so at least half of it occurs twice. Most prose can skip the trees.
        if _may_have_repeat(words, (min_words + 1) // 2):
            word_ids = dict(zip(words, range(len(words))))
            run_array = find_sequence_runs(
                [word_ids[word] for word in words], min_words
            )
            runs = list(map(tuple, run_array.tolist()))
            retained_words = compress(words, _collapse_keep_mask(run_array, len(words)))
        results.append((len(words), runs, b" ".join(retained_words)))
    return results


def _may_have_repeat(words: list[bytes], ngram_size: int) -> bool:
    """Check whether any word n-gram may occur twice. False positives are possible, but false negatives are not."""
    ngrams = zip(*(islice(words, offset, None) for offset in range(ngram_size)))
    return len(set(map(hash, ngrams))) < len(words) - ngram_size + 1


def _lyndon_ends(ranks: list[int]) -> list[int]:
    """Return the end of the longest Lyndon word at each position: the next lower-ranked suffix, or ``len(ranks)``."""
    ends, stack = [len(ranks)] * len(ranks), []
    for position, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            ends[stack.pop()] = position
        stack.append(position)
    return ends


def _collapse_keep_mask(runs: np.ndarray, num_words: int) -> list[bool]:
    starts, lengths, periods = runs.T
    start_counts, end_counts = (
        np.bincount(boundaries, minlength=num_words + 1)
        for boundaries in (starts + periods, starts + lengths)
    )
    return (np.cumsum(start_counts - end_counts) == 0).tolist()
