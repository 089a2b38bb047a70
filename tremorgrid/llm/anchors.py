"""Minimizer-style anchors for sliding text windows, used to route identical windows to the same partition.

A window's anchor is its fixed-length substring with the smallest hash, with ties going to the leftmost. The anchor
depends only on the window's symbols, and adjacent windows usually share it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tremorgrid.llm.blocks import (
    batch_by_size,
    get_lengths,
    find_run_starts,
    lengths_to_offsets,
)
from tremorgrid.llm.corpus import DOCUMENT_KEY_SCHEMA

# Runs of windows never cross a page boundary, which bounds the length of every slice taken from a text.
WINDOWS_PER_PAGE = 8192
_HASH_MULTIPLIER = 0x9E3779B1


def group_windows_by_anchor(
    texts: DataFrame, hashes_of: Callable, width: int, anchor_length: int
) -> DataFrame:
    """Group all windows of ``width`` symbols into runs of consecutive windows that share an anchor.

    ``texts`` has the columns ``doc``, ``base``, ``text`` and ``copies``. ``hashes_of`` maps a text to an array with up
    to 32 bits per symbol. Each output row is one run: the text's ``doc`` and ``base``, the ``first`` and ``last``
    window offsets, the ``anchor`` hash, and ``places``, the anchor's occurrence count in the run times ``copies``.
    """
    schema = f"{DOCUMENT_KEY_SCHEMA}, base bigint, first bigint, last bigint, anchor bigint, places bigint"
    return texts.mapInArrow(
        partial(_compute_anchor_batches, hashes_of, width, anchor_length), schema
    )


def find_window_anchors(
    symbols: np.ndarray, width: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the 64-bit hash of each new anchor."""
    half_hashes, span = symbols.astype(np.uint32), 1
    while 2 * span < anchor_length:
        half_hashes = _combine_hashes(half_hashes, span)
        span = 2 * span
    half_offset = anchor_length - span
    min_keys = (
        _combine_hashes(half_hashes, half_offset) * np.uint32(_HASH_MULTIPLIER)
    ).astype(np.int64) << 32
    min_keys |= np.arange(len(min_keys))
    span = 1
    num_candidates = width - anchor_length + 1
    while span < num_candidates:
        shift = min(span, num_candidates - span)
        min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
        span = span + shift
    change_points = find_run_starts(min_keys)
    positions = min_keys[change_points] & 0xFFFFFFFF
    return (
        change_points,
        half_hashes[positions].astype(np.int64) << 32
        | half_hashes[positions + half_offset],
    )


def _combine_hashes(hashes: np.ndarray, distance: int) -> np.ndarray:
    """Combine each hash with the one ``distance`` positions after it."""
    combined = hashes[: len(hashes) - distance] * np.uint32(
        pow(_HASH_MULTIPLIER, distance, 1 << 32)
    )
    combined += hashes[distance:]
    return combined


def _compute_anchor_batches(
    hashes_of: Callable,
    width: int,
    anchor_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = (
            (row, offset, symbols[offset : offset + WINDOWS_PER_PAGE + width - 1])
            for row, symbols in enumerate(
                hashes_of(text.as_py()) for text in batch["text"]
            )
            for offset in range(0, len(symbols) - width + 1, WINDOWS_PER_PAGE)
        )
        for page_batch in batch_by_size(pages, lambda page: len(page[2])):
            rows, offsets, contents = zip(*page_batch)
            page_ids, first, last, anchors, occurrences = _runs(
                list(contents), width, anchor_length
            )
            docs, offset = batch.select(["doc", "base", "copies"]).take(
                np.take(rows, page_ids)
            ), np.take(offsets, page_ids)
            runs = {"first": offset + first, "last": offset + last, "anchor": anchors}
            runs["places"] = occurrences * docs["copies"].to_numpy()
            yield pa.record_batch({"doc": docs["doc"], "base": docs["base"], **runs})


def _runs(
    pages: list[np.ndarray], width: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each run's page index, first and last window offsets in that page, anchor hash and occurrence count."""
    change_points, anchors = find_window_anchors(
        np.concatenate(pages), width, anchor_length
    )
    page_starts = lengths_to_offsets(get_lengths(pages))
    page_stops = page_starts + get_lengths(pages) - width + 1
    boundaries = np.unique(np.concatenate([change_points, page_starts, page_stops]))
    page_ids = page_starts.searchsorted(boundaries[:-1], "right") - 1
    within_page = boundaries[:-1] < page_stops[page_ids]
    page_ids = page_ids[within_page]
    first = boundaries[:-1][within_page]
    stop = boundaries[1:][within_page]
    anchors = anchors[change_points.searchsorted(first, "right") - 1]
    # Merge consecutive runs with the same anchor hash. Otherwise periodic text would emit a row every few symbols.
    starts = np.union1d(find_run_starts(anchors), find_run_starts(page_ids))
    counts = np.diff(starts, append=len(page_ids))
    offsets = page_starts[page_ids[starts]]
    return (
        page_ids[starts],
        first[starts] - offsets,
        stop[starts + counts - 1] - 1 - offsets,
        anchors[starts],
        counts,
    )
