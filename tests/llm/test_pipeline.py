"""Tests that each pipeline stage processes the previous stage's output and that an interrupted run resumes."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.support import (
    write_data_dir,
    documents,
    make_labels_table,
    generate_text,
)
from tests.support import assert_same_rows

FOOTER = "Copyright 2020 by the made-up press"
CLEAN_ROWS = [
    (n, generate_text(n, 80, lang), lang, "web", 0)
    for n, lang in enumerate((["en"] * 7 + ["de", "fr", "es"]) * 12)
]
ORIGINAL_TEXT = generate_text(500, 3000)
DIRTY_ROWS = [
    *[(200 + n, f"{generate_text(200 + n, 80)}\n{FOOTER}", "en") for n in range(6)],
    *[(300 + n, generate_text(300, 80), "en") for n in range(8)],
    *[(400, ORIGINAL_TEXT, "en"), (401, ORIGINAL_TEXT + " ending", "en")],
    *[
        (500, None),
        (501, ""),
        (502, "12345"),
        (503, generate_text(503, 90) + " " + generate_text(503, 80, "de")),
        CLEAN_ROWS[0],
    ],
    (None, generate_text(600, 80)),
]


def test_runs_stages_in_order_and_resumes_after_interruption(
    spark, tokenizer_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    data_dir = write_data_dir(
        tmp_path,
        CLEAN_ROWS + DIRTY_ROWS,
        labels=make_labels_table([(row[0], 1, 0) for row in CLEAN_ROWS[:60]]),
    )
    *upstream_stages, final_stage = corpus_pipeline.STAGES
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            corpus_pipeline, "STAGES", [*upstream_stages, (final_stage[0], interrupt)]
        )
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*[(name, interrupt) for name, _ in upstream_stages], final_stage],
    )
    pieces = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()

    identified, cleaned, deduplicated, mixed = (
        spark.read.parquet(f"{tmp_path}/out/{name}/*").collect()
        for name, _ in upstream_stages
    )

    def get_dropped_ids(before: list, after: list) -> set:
        return {row[0] for row in before} - {row.doc_id for row in after}

    assert get_dropped_ids(CLEAN_ROWS + DIRTY_ROWS, identified) == {500, 501, 502, 503}
    assert get_dropped_ids(identified, cleaned) == set(range(301, 308))
    assert [row.doc_id for row in cleaned if FOOTER in row.text] == [200]
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert (
        get_dropped_ids(cleaned, deduplicated) == {401}
        and len(deduplicated) == len(cleaned) - 2
    )
    assert (
        set(mixed) < set(deduplicated) and sum(row.lang == "de" for row in mixed) > 20
    )
    assert sorted(str(piece.doc_id) for piece in pieces if piece.start == 0) == sorted(
        str(row.doc_id) for row in mixed
    )


EDGE_CASE_ROWS = [
    (None, None),
    (1, "a b"),
    (1, "a b"),
    (2, ""),
    (3, generate_text(3, 40_000)),
]
# Indices of the EDGE_CASE_ROWS that each stage keeps when there are no language or domain labels to train on.
EXPECTED_KEPT_IDS = {
    "language_id": [1, 2, 4],
    "line_dedup": [1, 2, 4],
    "simhash_dedup": [1, 3, 4],
}


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_empty_and_edge_case_input(
    spark, tokenizer_dir, tmp_path, name, stage, rows
):
    result_df = stage(
        spark,
        documents(spark, rows),
        write_data_dir(tmp_path, [], labels=make_labels_table([])),
    )
    expected = [
        row
        for i, row in enumerate(rows)
        if i in EXPECTED_KEPT_IDS.get(name, range(len(rows)))
    ]
    if stage is corpus_pipeline.pack_sequences:
        packed_df = result_df.where("start = 0").selectExpr("doc_id", "doc_tokens > 1")
        assert_same_rows(packed_df, [(doc_id, bool(text)) for doc_id, text in expected])
    else:
        assert tuple(result_df.columns) == corpus_pipeline.COLUMNS
        assert_same_rows(result_df.select("doc_id", "text"), expected)
