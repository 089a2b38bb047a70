"""Assign each line to a leaf of the template tree and hash its remaining fields."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorgrid.llm.blocks import get_lengths, lengths_to_offsets, iter_text_blocks
from tremorgrid.llm.corpus import DOCUMENT_KEY_SCHEMA, document_key, text_bytes

_SPACE, _PLAIN, _VARIABLE = range(3)
_BYTE_KINDS = bytes(
    (
        _SPACE
        if byte in b" \t\n\v\f\r"
        else _VARIABLE if byte in b"0123456789@" else _PLAIN
    )
    for byte in range(256)
)
_URL_PATTERN = re.compile(b"://")
# An 8 MB bitmap, with a false positive rate of about 1.5% per million inserted keys.
_SIEVE_WORDS = 1 << 20


def compute_leaf_keys(documents: DataFrame, leading_tokens: int) -> DataFrame:
    """Compute the ``leaf`` key of each non-blank line: a hash of its token count and leading tokens.

    Tokens containing a digit, ``@`` or ``://`` are masked to the same value, unless the line has only such tokens.
    """
    return documents.select(text_bytes()).mapInArrow(
        partial(_compute_leaf_batches, leading_tokens), "leaf bigint"
    )


def parse_lines(
    documents: DataFrame, leading_tokens: int, leaves: np.ndarray
) -> DataFrame:
    """Return ``doc``, ``line_no``, ``leaf`` and ``fields`` for each line that passes the ``leaves`` bitmap filter.

    ``fields`` has a hash for each token after the leading ones. A line without such tokens has one empty field.

    The fixed-size filter (see :func:`build_bitmap_filter`) is sent to the tasks to avoid shuffling text. It has no
    false negatives, but may admit false positive leaves, in which case all their lines are returned.
    """
    return _parse_selected_lines(
        documents, leading_tokens, partial(_select_by_leaf, leaves)
    )


def find_cross_leaf_candidates(
    documents: DataFrame, leading_tokens: int, leaves: np.ndarray, models: DataFrame
) -> DataFrame:
    """Find lines excluded by :func:`parse_lines` that may approximately match the ``fields`` of a model.

    A *window* is eight consecutive fields, taken with a stride of ten. A line must share a window with a same-length
    model if it has fewer mismatched fields than windows. One-byte token fingerprints are enough to filter out prose.
    """
    window_filter = build_bitmap_filter(
        models.select("fields").mapInArrow(_compute_model_window_keys, "window bigint")
    )
    return _parse_selected_lines(
        documents,
        leading_tokens,
        partial(_select_by_window, leaves, window_filter, leading_tokens),
    )


def build_bitmap_filter(keys: DataFrame) -> np.ndarray:
    """Build a bitmap with one bit set per key. A key's low six bits select the bit, and the rest select the word."""
    words = keys.toDF("key").groupBy(
        expr(f"shiftrightunsigned(key, 6) % {_SIEVE_WORDS} AS word")
    )
    words = words.agg(expr("bit_or(shiftleft(1L, int(key & 63))) AS bits")).toArrow()
    bitmap = np.zeros(_SIEVE_WORDS, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _parse_selected_lines(
    documents: DataFrame, leading_tokens: int, choose: Callable
) -> DataFrame:
    schema = f"{DOCUMENT_KEY_SCHEMA}, line_no int, leaf bigint, fields array<bigint>"
    return documents.select(document_key(), text_bytes()).mapInArrow(
        partial(_parse_batches, leading_tokens, choose), schema
    )


def _might_contain(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = sieve[(keys.view(np.uint64) >> np.uint64(6)) % np.uint64(len(sieve))]
    return (words >> (keys & 63) & 1).astype(bool)


def _select_by_leaf(
    sieve: np.ndarray, lines: _TokenizedLines, leaves: np.ndarray
) -> np.ndarray:
    return np.flatnonzero(_might_contain(sieve, leaves))


def _select_by_window(
    parsed: np.ndarray,
    sieve: np.ndarray,
    skipped: int,
    lines: _TokenizedLines,
    leaves: np.ndarray,
) -> np.ndarray:
    unparsed = np.flatnonzero(
        ~_might_contain(parsed, leaves) & (lines.counts > skipped)
    )
    line_indices, keys = _compute_window_keys(
        lines.marks(),
        lines.firsts[unparsed] + skipped,
        lines.counts[unparsed] - skipped,
    )
    return unparsed[np.unique(line_indices[_might_contain(sieve, keys)])]


def _compute_model_window_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["fields"].value_lengths().to_numpy().astype(np.int64)
        fingerprints = batch["fields"].flatten().to_numpy().astype(np.uint8)
        yield pa.record_batch(
            {
                "window": _compute_window_keys(
                    fingerprints, lengths_to_offsets(sizes), sizes
                )[1]
            }
        )


def _compute_window_keys(
    fingerprints: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's line index and key, for lines with ``sizes`` field fingerprints starting at ``offsets``."""
    window_counts = (sizes + 2) // 10
    line_indices = np.repeat(np.arange(len(sizes)), window_counts)
    window_indices = (
        np.arange(len(line_indices)) - lengths_to_offsets(window_counts)[line_indices]
    )
    windows = _sliding_uint64(fingerprints.tobytes())[
        offsets[line_indices] + 10 * window_indices
    ]
    position_keys = (sizes[line_indices] << 32) + window_indices
    return line_indices, _splitmix64_mix(
        _splitmix64_mix(windows) + position_keys.view(np.uint64)
    ).view(np.int64)


def _compute_leaf_batches(
    leading_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if leaves := [
            _TokenizedLines(texts).leaves(leading_tokens)
            for texts in iter_text_blocks(batch["text"])
        ]:
            yield pa.record_batch({"leaf": np.concatenate(leaves)})


def _parse_batches(
    leading_tokens: int, choose: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in iter_text_blocks(batch["text"]):
            lines = _TokenizedLines(texts)
            leaves = lines.leaves(leading_tokens)
            selected = choose(lines, leaves)
            line_numbers = lines.numbers[selected]
            fields = lines.fields(selected, leading_tokens)
            doc_keys = batch["doc"].take(row_offset + lines.rows[selected])
            row_offset = row_offset + len(texts)
            yield pa.record_batch(
                {
                    "doc": doc_keys,
                    "line_no": line_numbers,
                    "leaf": leaves[selected],
                    "fields": fields,
                }
            )


class _TokenizedLines:
    """The non-blank lines in a block of texts. Token offsets are computed eagerly, and hashes on demand."""

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join([b"", *texts, b""])
        text_starts = lengths_to_offsets(get_lengths(texts) + 1)
        newline_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) == ord("\n")
        )
        self.token_starts, self.token_ends, is_variable = _tokenize(self.data)
        first_token_indices = self.token_starts.searchsorted(newline_offsets)
        token_counts = np.diff(first_token_indices)
        line_indices = np.flatnonzero(token_counts)
        self.firsts = first_token_indices[line_indices]
        self.counts = token_counts[line_indices]
        self.rows = text_starts.searchsorted(newline_offsets[line_indices], "right") - 1
        self.numbers = (
            line_indices - newline_offsets.searchsorted(text_starts)[self.rows]
        ).astype(np.int32)
        self.masked = is_variable & ~np.repeat(
            np.logical_and.reduceat(is_variable, self.firsts), self.counts
        )

    def leaves(self, leading_tokens: int) -> np.ndarray:
        """Return the leaf key of each line."""
        leaves = _splitmix64_mix(self.counts.astype(np.uint64))
        for position in range(leading_tokens):
            has_token = self.counts > position
            leaves[has_token] = _splitmix64_mix(
                leaves[has_token] + self._hashes(self.firsts[has_token] + position)
            )
        return leaves.view(np.int64)

    def fields(self, line_indices: np.ndarray, leading_tokens: int) -> pa.Array:
        """Return the field hashes of each selected line."""
        trailing_counts = self.counts[line_indices] - leading_tokens
        sizes = np.maximum(trailing_counts, 1)
        token_indices = np.arange(sizes.sum()) + np.repeat(
            self.firsts[line_indices] + leading_tokens - lengths_to_offsets(sizes),
            sizes,
        )
        fields = np.zeros(len(token_indices), np.uint64)
        has_token = np.repeat(trailing_counts > 0, sizes)
        fields[has_token] = self._hashes(token_indices[has_token])
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes)).astype(np.int32), fields.view(np.int64)
        )

    def marks(self, token_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Compute each token's one-byte fingerprint (its hash's low byte) from its length, first byte and last byte."""
        starts = self.token_starts[token_indices]
        ends = self.token_ends[token_indices]
        data = np.frombuffer(self.data, np.uint8)
        fingerprints = (
            data[starts] * np.uint8(29)
            + data[ends - 1]
            + (ends - starts).astype(np.uint8) * np.uint8(83)
        )
        return np.where(self.masked[token_indices], np.uint8(1), fingerprints)

    def _hashes(self, token_indices: np.ndarray) -> np.ndarray:
        """Hash tokens. Those of up to 16 bytes use a vectorized hash of their length and first and last 8 bytes."""
        starts = self.token_starts[token_indices]
        ends = self.token_ends[token_indices]
        lengths = ends - starts
        uint64_view = _sliding_uint64(self.data)
        prefixes = uint64_view[starts] << (8 * np.maximum(8 - lengths, 0)).view(
            np.uint64
        )
        suffixes = uint64_view[np.maximum(ends - 8, starts)] * (lengths > 8)
        hashes = _splitmix64_mix(
            _splitmix64_mix(prefixes)
            + lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            + suffixes
        )
        long_tokens = map(
            self.data.__getitem__,
            map(slice, starts[lengths > 16].data, ends[lengths > 16].data),
        )
        hashes[lengths > 16] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_tokens), np.uint64
        )
        return np.where(
            self.masked[token_indices], np.uint64(0), hashes << np.uint64(8)
        ) | self.marks(token_indices)


def _tokenize(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token start offsets, end offsets and a variable-token mask. Input must start and end with whitespace."""
    byte_classes = np.frombuffer(data.translate(_BYTE_KINDS), np.uint8)
    starts, ends = (
        (np.flatnonzero(np.diff(byte_classes == _SPACE)) + 1).reshape(-1, 2).T.copy()
    )
    is_variable = np.zeros(len(starts), bool)
    for marker_offsets in (
        np.flatnonzero(byte_classes == _VARIABLE),
        [match.start() for match in _URL_PATTERN.finditer(data)],
    ):
        is_variable[starts.searchsorted(marker_offsets, "right") - 1] = True
    return starts, ends, is_variable


def _sliding_uint64(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
