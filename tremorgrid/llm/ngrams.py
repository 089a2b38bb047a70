"""Executor-side hashing of byte n-grams for a block of texts."""

from __future__ import annotations

import numpy as np

MAX_ORDER = 4
# Odd multipliers with well-mixed bits, one for each n-gram order.
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)


def hash_byte_ngrams(data: bytes, order: int, bits: int) -> np.ndarray:
    """Hash the n-gram starting at each byte into one of ``2 ** bits`` buckets. All-zero n-grams map to bucket 0."""
    windows = np.ndarray(len(data), "<u4", data + bytes(MAX_ORDER), strides=1)
    ngrams = windows & np.uint32(256**order - 1)
    ngrams *= np.uint32(_HASH_MULTIPLIERS[order - 1])
    ngrams >>= np.uint32(32 - bits)
    return ngrams.astype(np.intp)
