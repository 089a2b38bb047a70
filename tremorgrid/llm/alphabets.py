"""Byte-level and word-level tokenization for duplicate substring detection.

Each alphabet defines how Spark extracts a span of tokens, how a task hashes tokens to select anchors, and how a shard
assigns token IDs for sorting. Hash collisions only affect performance. Token IDs never collide.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    regexp_extract_all,
    sequence,
    substring,
    transform,
)

from tremorgrid.llm.blocks import split_text


class ByteAlphabet:
    """Treats each byte of the UTF-8 text as a token."""

    dtype, size = np.uint16, 256

    @staticmethod
    def split(text: Column) -> Column:
        """Return the tokens of a binary text column, for use with :meth:`between`."""
        return text

    @staticmethod
    def between(tokens: Column, start: Column, end: Column) -> Column:
        """Return the tokens from ``start`` (inclusive) to ``end`` (exclusive) as binary text."""
        return substring(tokens, (start + 1).cast("int"), (end - start).cast("int"))

    @staticmethod
    def hashes(text: bytes) -> np.ndarray:
        """Return a hash for each token that is stable across tasks."""
        return np.frombuffer(text, np.uint8)

    def numbers(self, text: bytes) -> np.ndarray:
        """Return an ID below ``size`` for each token. Distinct tokens get distinct IDs."""
        return self.hashes(text)


class WordAlphabet:
    """Tokenizes on ASCII whitespace, so spacing is ignored. Has the same interface as :class:`ByteAlphabet`."""

    dtype = np.int32

    def __init__(self) -> None:
        self._numbers = defaultdict(count().__next__)

    @property
    def size(self) -> int:
        """Number of distinct words assigned an ID so far. The vocabulary is held in memory."""
        return len(self._numbers)

    @staticmethod
    def split(text: Column) -> Column:
        return regexp_extract_all(text.cast("string"), lit(r"\S+"), 0)

    @staticmethod
    def between(tokens: Column, start: Column, end: Column) -> Column:
        # Inside a lambda, a slice would copy the entire token array for every span.
        return array_join(
            transform(sequence(start, end - 1), lambda index: tokens[index]), " "
        ).cast("binary")

    @staticmethod
    def hashes(text: bytes) -> np.ndarray:
        return np.concatenate(
            [
                np.fromiter(map(zlib.crc32, chunk.split()), np.uint32)
                for chunk in split_text(text)
            ]
        )

    def numbers(self, text: bytes) -> np.ndarray:
        return np.fromiter(map(self._numbers.__getitem__, text.split()), self.dtype)
