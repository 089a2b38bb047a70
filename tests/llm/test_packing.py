"""Tests that sequence packing preserves the tokenizer's exact token IDs and needs no padding."""

from __future__ import annotations

import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import write_data_dir, documents, generate_text
from tremorgrid.llm.packing import (
    decompose,
    pack_documents,
    piece_lengths,
    write_buckets,
)
from tremorgrid.llm.queries import sequence_packing, resolve_tokenizer_path
from tremorgrid.llm.tokenizing import Encoder

TEXTS = [
    None,
    "",
    " \n",
    "It's ΟΔΟΣ İ é ́x ~ a~b",
    "a<|endoftext|>b\xa0c\x1cd",
    "x" * 3000,
    generate_text(1, 30_000, "fr"),
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(resolve_tokenizer_path(tokenizer_dir))


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer):
    return Encoder(tokenizer.to_str(), memory_bits=2)


def ids_of(tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def test_piece_lengths_follow_binary_decomposition():
    assert piece_lengths(1, 4096) == [1] and piece_lengths(4096, 4096) == [4096]
    assert piece_lengths(9000, 4096) == [4096, 4096, 512, 256, 32, 8]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n\t~'sA.́")),
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, forgetful_encoder, texts):
    assert forgetful_encoder.by_words
    assert forgetful_encoder.encode([text.encode() for text in texts]) == [
        ids_of(tokenizer, text) for text in texts
    ]


def test_texts_without_spaces_are_not_cached(tokenizer):
    encoder = Encoder(tokenizer.to_str())
    texts = [generate_text(n, 300).replace(" ", "").encode() for n in range(300)]
    tracemalloc.start()
    encoder.encode(texts)
    retained_bytes = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert retained_bytes < sum(map(len, texts)) / 10


def test_whitespace_preserving_tokenizer_encodes_whole_texts(tokenizer_dir):
    byte_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    assert Encoder(byte_tokenizer.to_str()).encode([b"two  words"]) == [
        ids_of(byte_tokenizer, "two  words")
    ]


def test_every_token_belongs_to_exactly_one_piece(cluster, tokenizer, tmp_path):
    pieces = (
        sequence_packing(cluster, write_data_dir(tmp_path, TEXTS))
        .orderBy("doc_id", "start")
        .collect()
    )
    assert sorted(piece.sequence_id for piece in pieces) == list(range(len(pieces)))
    assert all(
        piece.offset == 0 and piece.length.bit_count() == 1 and piece.length <= 4096
        for piece in pieces
    )
    for doc_id, text in enumerate(TEXTS):
        id_bytes = ids_of(tokenizer, text) + b"\2\0\0\0"
        start = 0
        for piece in (piece for piece in pieces if piece.doc_id == doc_id):
            checksum = zlib.crc32(id_bytes[4 * start : 4 * (start + piece.length)])
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (
                start,
                checksum,
                len(id_bytes) // 4,
            )
            start += piece.length
        assert start == len(id_bytes) // 4


def test_fills_batches_and_preserves_duplicate_rows(
    cluster, tokenizer, tokenizer_dir, tmp_path
):
    rows = [
        *[(doc_id, generate_text(doc_id, 3 * doc_id)) for doc_id in range(40)],
        *[(None, generate_text(9, 25))] * 20,
    ]
    packed_df = pack_documents(
        documents(cluster, rows),
        resolve_tokenizer_path(tokenizer_dir),
        2,
        max_length=16,
        batch_tokens=32,
    )
    write_buckets(packed_df, f"{tmp_path}/buckets")
    pieces = cluster.read.parquet(f"{tmp_path}/buckets").collect()
    assert sum(len(piece.token_ids) for piece in pieces) == sum(
        len(ids_of(tokenizer, text)) + 4 for _, text in rows
    )
    assert len({piece.sequence_id for piece in pieces}) == len(pieces)
    batch_sizes = Counter((piece.length, piece.batch) for piece in pieces)
    assert all(
        length * size == 32 or (length, batch + 1) not in batch_sizes
        for (length, batch), size in batch_sizes.items()
    )


def test_empty_input(spark, tokenizer_dir):
    assert pack_documents(
        documents(spark, []), resolve_tokenizer_path(tokenizer_dir), 2
    ).isEmpty()


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        decompose(documents(spark, []), "unread.json", 2, max_length=3000)
