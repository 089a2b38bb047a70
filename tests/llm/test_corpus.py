"""Test sparse joins, which avoid shuffling unmatched rows, and splitting texts into size-bounded blocks."""

from __future__ import annotations

import re

import pytest

from tests.support import assert_same_rows
from tremorgrid.llm import corpus, sieve
from tremorgrid.llm.blocks import BLOCK_BYTES, iter_part_blocks
from tremorgrid.llm.corpus import left_join_sparse
from tremorgrid.llm.sieve import BitmapFilter


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, rejected_df = BitmapFilter.of(
        spark.range(0, 100_000, 20), "id", 5000
    ).split(spark.range(100_000), "id")
    assert (
        rejected_df.where("id % 20 = 0").isEmpty()
        and 100_000 - rejected_df.count()
        == candidates_df.count()
        < 5000 + 0.04 * 95_000
    )


@pytest.mark.parametrize(
    ("findings", "max_pages", "partitions"), [(30, 1, 4), (90, 1, 9), (200, 0, 20)]
)
def test_sparse_join_partition_count_scales_with_right_side(
    cluster, monkeypatch, capsys, findings, max_pages, partitions
):
    monkeypatch.setattr(corpus, "FINDINGS_PER_TASK", 10)
    monkeypatch.setattr(sieve, "MAX_PAGES", max_pages)
    joined_df = left_join_sparse(
        cluster.range(300),
        cluster.range(findings).selectExpr("id", "-id AS finding"),
        "id",
    )
    joined_df.explain()
    plan = capsys.readouterr().out
    assert (
        set(re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)) == {str(partitions)}
        and "Sort" not in plan
    )
    assert_same_rows(joined_df, [(i, -i if i < findings else None) for i in range(300)])


def test_text_without_whitespace_is_split_on_character_boundaries():
    texts = [b"", ("x" + "😀" * 300_000).encode(), b"two words"]
    parts = [
        (text_index, part)
        for text_indices, block in iter_part_blocks(texts)
        for text_index, part in zip(text_indices, block)
    ]
    assert max(len(part) for _, part in parts) <= 2 * BLOCK_BYTES + 3
    reassembled = [
        "".join(part.decode() for text_index, part in parts if text_index == i)
        for i in range(3)
    ]
    assert [text.encode() for text in reassembled] == texts and parts[0] == (0, b"")
