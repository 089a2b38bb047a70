"""Test that exact deduplication groups texts if and only if they are equal, even with frequent hash collisions."""

from __future__ import annotations

from pyspark.sql.functions import col, length

from tests.llm.support import (
    write_data_dir,
    run_reference_sql,
    documents,
    generate_text,
)
from tests.support import assert_same_rows
from tremorgrid.llm.exact_dedup import content_defined_chunks, find_exact_duplicates
from tremorgrid.llm.queries import exact_dedup

LONG_TEXT = generate_text(1, 60_000)
ROWS = [
    *enumerate(
        [
            LONG_TEXT,
            LONG_TEXT + "!",
            LONG_TEXT,
            None,
            "",
            " ",
            "a.b.",
            "b.a.",
            "a.b.",
            "A.b.",
            "é",
            "é",
            "😀" * 700,
        ]
    ),
    *enumerate(["x" * 70_000, "x" * 70_001, "same. " * 900, "same. " * 901], start=20),
    *[
        (30, "twice"),
        (30, "twice"),
        (None, "a.b."),
        (None, "nameless"),
        (31, "one id"),
        (31, "two texts"),
    ],
    *[(100 + i, "a third of all rows") for i in range(15)],
]


def test_duplicate_groups_match_reference_sql(cluster, tmp_path):
    assert_same_rows(
        exact_dedup(cluster, write_data_dir(tmp_path, ROWS)),
        run_reference_sql("exact_duplicate_groups", ROWS),
    )


def test_hash_collisions_do_not_affect_results(cluster):
    result_df = find_exact_duplicates(
        documents(cluster, ROWS[3:]), 1, digest=lambda chunk: length(chunk) % 2
    )
    assert_same_rows(result_df, run_reference_sql("exact_duplicate_groups", ROWS[3:]))


def test_keeps_largest_id_and_treats_null_as_empty(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(5, None), (9, ""), (7, "x")])
    ).drop("text_sha256")
    assert_same_rows(result_df, [(5, 9, 2, False), (9, 9, 2, True), (7, 7, 1, True)])


def test_chunks_round_trip_and_are_stable_after_an_edit(spark):
    texts = [LONG_TEXT, "An opening. " + LONG_TEXT, "", "no stops " * 50_000]
    chunked_texts = [
        row[0]
        for row in documents(spark, texts)
        .select(content_defined_chunks(col("text")))
        .collect()
    ]
    assert ["".join(chunks) for chunks in chunked_texts] == texts
    assert (
        len(chunked_texts[0]) > 200
        and len(set(chunked_texts[1]) - set(chunked_texts[0])) <= 2
    )
    assert max(len(chunk) for chunks in chunked_texts for chunk in chunks) <= 128 * 256


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
