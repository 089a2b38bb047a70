"""A fixed-size cache from short words to their token ids, with batched reads and writes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tremorgrid.llm.blocks import lengths_to_offsets

# A key holds a word's bytes, with its length in the last byte. A value holds its ids, with their count stored last.
_KEY_BYTES, _VALUE_IDS = 24, 12
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class WordCache:
    """A direct-mapped cache that evicts on collision. Full keys are compared, so there are no false hits."""

    def __init__(self, slot_bits: int, max_token_id: int) -> None:
        self._shift = np.uint64(64 - slot_bits)
        self._keys = np.zeros((1 << slot_bits, _KEY_BYTES // 8), np.uint64)
        self._values = np.zeros(
            (1 << slot_bits, _VALUE_IDS), np.min_scalar_type(max_token_id)
        )
        self._masks = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(
            np.uint64
        )

    def ids_of(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray, encode: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words at the given offsets, and the token count per word.

        ``encode`` is called with the list of uncached words and must return the same two arrays for them.
        """
        lengths = np.minimum(ends - starts, _KEY_BYTES)
        windows = np.ndarray(
            len(data), f"V{_KEY_BYTES}", data + bytes(_KEY_BYTES), strides=1
        )
        keys = windows[starts].view(np.uint64).reshape(
            -1, _KEY_BYTES // 8
        ) & self._masks.take(lengths, axis=0)
        keys.view(np.uint8)[:, -1] = lengths
        slots = (
            (keys ^ keys >> np.uint64(32)) @ _HASH_MULTIPLIERS >> self._shift
        ).astype(np.intp)
        key_diffs = self._keys.take(slots, axis=0) ^ keys
        values = self._values.take(slots, axis=0)
        misses = np.flatnonzero(key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2])

        miss_spans = zip(starts[misses].tolist(), ends[misses].tolist())
        new_ids, new_counts = encode([data[start:end] for start, end in miss_spans])
        id_buffer = np.concatenate([values.ravel(), new_ids.astype(values.dtype)])
        counts = values[:, -1].astype(np.intp)
        offsets = np.arange(len(starts)) * _VALUE_IDS
        counts[misses], offsets[misses] = new_counts, values.size + lengths_to_offsets(
            new_counts
        )

        cacheable = misses[(lengths[misses] < _KEY_BYTES) & (new_counts < _VALUE_IDS)]
        cacheable = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        new_values = id_buffer.take(
            offsets[cacheable, None] + np.arange(_VALUE_IDS), mode="clip"
        )
        new_values[:, -1] = counts[cacheable]
        self._keys[slots[cacheable]], self._values[slots[cacheable]] = (
            keys[cacheable],
            new_values,
        )
        return (
            id_buffer.take(
                np.repeat(offsets - lengths_to_offsets(counts), counts)
                + np.arange(counts.sum())
            ),
            counts,
        )
