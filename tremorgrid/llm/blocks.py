"""Helpers for processing the texts of an Arrow batch in size-bounded blocks within a task."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tremorgrid.llm.corpus import text_bytes

# Small enough that the arrays derived from a block fit in the CPU cache.
BLOCK_BYTES = 1 << 17
MAX_TEXTS_PER_BLOCK = 512
_WHITESPACE_PATTERN = re.compile(rb"\s")
_UTF8_CHUNK_PATTERN = re.compile(rb"(?s).{1,%d}[\x80-\xbf]{0,3}|\A" % (2 * BLOCK_BYTES))


def apply_text_udf(func: Callable[[list[bytes]], Iterable], result_type: str) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It takes a block of UTF-8 texts and returns one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts):
        chunks = [
            pa.array(func(block), arrow_type) for block in iter_text_blocks(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(apply, spark_type)(text_bytes())


def iter_text_blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the texts in size-bounded blocks, preserving order. An oversized text gets its own block."""
    return batch_by_size((text.as_py() for text in texts), len)


def split_text(text: bytes) -> Iterator[bytes]:
    """Split a text into parts of about ``BLOCK_BYTES``, breaking only before whitespace to keep words intact."""
    start = 0
    while match := _WHITESPACE_PATTERN.search(text, start + BLOCK_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def iter_part_blocks(
    texts: Iterable[bytes],
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Split the texts with :func:`split_text` and yield blocks as (source text indexes, parts) pairs.

    A part that runs for another block without whitespace is split at a character boundary to keep block size bounded.
    """
    parts = (
        (index, part) for index, text in enumerate(texts) for part in split_text(text)
    )
    indexed_chunks = (
        (index, chunk)
        for index, part in parts
        for chunk in _UTF8_CHUNK_PATTERN.findall(part)
    )
    for batch in batch_by_size(indexed_chunks, lambda item: len(item[1])):
        yield np.array([index for index, _ in batch]), [part for _, part in batch]


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def get_lengths(items: list) -> np.ndarray:
    """Return the length of each item."""
    return np.fromiter(map(len, items), np.int64, len(items))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def batch_by_size(items: Iterable, size_fn: Callable) -> Iterator[list]:
    """Group items into batches of at most ``BLOCK_BYTES``, preserving order. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and (
            batch_size + size_fn(item) > BLOCK_BYTES
            or len(batch) == MAX_TEXTS_PER_BLOCK
        ):
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size_fn(item)
    if batch:
        yield batch
