"""Task-local encoding of texts to token ids with a ``tokenizers`` vocabulary."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

import numpy as np
from tokenizers import Tokenizer

from tremorgrid.llm.blocks import get_lengths, iter_part_blocks
from tremorgrid.llm.word_memory import WordCache

ID_BYTES = 4
# About a million cache slots, using roughly 50 MB per Python worker.
CACHE_BITS = 20
_PROBE_TEXT = " It's  a Tést,\tof\r\nspacing: 12.5 ́x\x0b(ok)!\x0c\n\nend "
_SEPARATOR = "~"
_LETTERS = "".join(
    chr(code)
    for code in (*range(0x41, 0x7B), *range(0xC0, 0x100))
    if chr(code).isalpha()
)
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"(?m)^(?:([{_LETTERS}]+)([{_PUNCTUATION}]*)$|.+)")
_OTHER, _SPACE, _LETTER, _STOP = range(4)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if byte.isspace()
        else (
            _LETTER
            if byte.isalpha()
            else _STOP if byte in _PUNCTUATION.encode() else _OTHER
        )
    )
    for byte in (bytes([code]) for code in range(256))
)


class Encoder:
    """Encodes texts as little-endian 32-bit token ids, exactly matching the tokenizer with no special tokens added.

    Two fast paths are enabled when a probe confirms that they produce the same ids. If the tokenizer discards
    whitespace, a text's ids are the concatenation of its words' ids, so recent words are cached. Uncached plain words
    (Latin letters with optional trailing punctuation) go directly to the tokenizer's model, bypassing the slower
    normalizer and pre-tokenizer.

    Internally, an id sequence is a string with one code point per id, because strings are fastest to join in Python.
    """

    def __init__(self, definition: str, memory_bits: int = CACHE_BITS) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = WordCache(memory_bits, max(self._tokenizer.get_vocab().values()))
        probe = _PROBE_TEXT.encode()
        text_ids, self._divider, *word_ids = self._each(
            [probe, _SEPARATOR.encode(), *probe.split()]
        )
        self.by_words = text_ids == "".join(word_ids) and len(self._divider) == 1
        self._spellings = self._character_spellings()
        probes = [
            f"W{letter}rd{suffix}".encode()
            for letter in _LETTERS
            for suffix in ("", _PUNCTUATION, *_PUNCTUATION)
        ]
        if self._spellings and self._plain(probes) != self._each(probes):
            self._spellings = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text."""
        if not self.by_words:
            return list(map(_pack_ids, self._each(texts)))
        encoded = [[] for _ in texts]
        for text_indices, parts in iter_part_blocks(texts):
            data = b" ".join([b"", *parts, b""])
            starts, ends = self._word_places(data)
            ids, counts = self._memory.ids_of(data, starts, ends, self._new_words)
            part_ends = np.append(0, np.cumsum(counts))[
                starts.searchsorted(np.cumsum(get_lengths(parts) + 1))
            ]
            for text_index, part_ids in zip(
                text_indices.tolist(), np.split(ids.astype("<u4"), part_ends)
            ):
                encoded[text_index].append(part_ids.tobytes())
        return [b"".join(parts) for parts in encoded]

    def _word_places(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word.

        If the plain-word fast path is enabled, a trailing punctuation mark after a letter counts as a separate word.
        """
        byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
        is_space = byte_classes == _SPACE
        starts = is_space[:-1] & ~is_space[1:]
        ends = ~is_space[:-1] & is_space[1:]
        if self._spellings:
            is_trailing_punct = (
                (byte_classes[:-2] == _LETTER)
                & (byte_classes[1:-1] == _STOP)
                & is_space[2:]
            )
            starts[:-1] |= is_trailing_punct
            ends[:-1] |= is_trailing_punct
        return np.flatnonzero(starts) + 1, np.flatnonzero(ends) + 1

    def _new_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode uncached words, returning their concatenated ids and the token count per word."""
        ids_by_word = dict.fromkeys(words, "")
        if ids_by_word and self._spellings:
            ids_by_word = dict(zip(ids_by_word, self._plain(list(ids_by_word))))
        fallback_words = [
            word for word, word_ids in ids_by_word.items() if not word_ids
        ]
        ids_by_word.update(zip(fallback_words, self._each_word(fallback_words)))
        sequences = list(map(ids_by_word.__getitem__, words))
        return np.frombuffer(_pack_ids("".join(sequences)), "<u4"), get_lengths(
            sequences
        )

    def _each(self, texts: list[bytes]) -> list[str]:
        strings = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return ["".join(map(chr, encoding.ids)) for encoding in encodings]

    def _each_word(self, words: list[bytes]) -> list[str]:
        """Encode the words as one separator-joined text, or individually if any word also yields the separator id."""
        word_ids = self._each([f" {_SEPARATOR} ".encode().join(words)])[0].split(
            self._divider
        )
        return word_ids if len(word_ids) == len(words) else self._each(words)

    def _character_spellings(self) -> dict[int, str]:
        """Map each plain-word character to its model input. Empty if a plain word could be an added token."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        chars = _LETTERS + _PUNCTUATION
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if (
            normalizer is None
            or splitter is None
            or any(set(token.content) <= set(chars) for token in added_tokens)
        ):
            return {}
        pieces = {
            ord(char): splitter.pre_tokenize_str(normalizer.normalize_str(char))
            for char in chars
        }
        return {
            code: "".join(piece for piece, _ in char_pieces)
            for code, char_pieces in pieces.items()
        }

    def _plain(self, words: list[bytes]) -> list[str]:
        """Return the ids of each plain word, and an empty sequence for any other word."""
        stems, suffixes = zip(
            *_PLAIN_WORD.findall(b"\n".join(words).decode(errors="replace"))
        )
        unique_suffixes = list(set(suffixes))
        suffix_ids = dict(zip(unique_suffixes, self._modelled(unique_suffixes)))
        return [
            stem_ids + suffix_ids[suffix]
            for stem_ids, suffix in zip(self._modelled(stems), suffixes)
        ]

    def _modelled(self, pieces: Sequence[str]) -> list[str]:
        inputs = "\n".join(pieces).translate(self._spellings).split("\n")
        return [
            "".join([chr(token.id) for token in tokens])
            for tokens in map(self._tokenizer.model.tokenize, inputs)
        ]


def _pack_ids(ids: str) -> bytes:
    return ids.encode("utf-32-le", "surrogatepass")
