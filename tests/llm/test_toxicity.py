"""Test toxicity detection on held-out documents and misspelled insults. All toxic texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    write_data_dir,
    documents,
    is_held_out,
    make_labels_table,
    generate_text,
    with_conflicting_columns,
)
from tremorgrid.llm.queries import toxicity
from tremorgrid.llm.sampling import stratified_sample
from tremorgrid.llm.toxicity import (
    train_toxicity_model,
    loss_gradients,
    score_toxicity,
    build_subword_bags,
)

INSULTS = ["dimwit", "nincompoop", "buffoon", "numskull"]
TOXIC_FLAGS = [number % 4 == 0 for number in range(400)]
TEXTS = [
    generate_text(n, 40) + f" {INSULTS[n // 4 % 4]} {INSULTS[n // 16 % 4]}" * toxic
    for n, toxic in enumerate(TOXIC_FLAGS)
]
LABELS = [(doc_id, 1, int(toxic)) for doc_id, toxic in enumerate(TOXIC_FLAGS)]


def labels(spark, rows: list[tuple]):
    return with_conflicting_columns(spark.createDataFrame(make_labels_table(rows)))


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1, 1), (400, 1, None), (999, 1, 1), LABELS[0]]
    return train_toxicity_model(
        documents(spark, [*TEXTS, None, (0, TEXTS[0])]),
        labels(spark, LABELS + edge_case_labels),
    )


def reference_ngram_counts(text: str) -> Counter:
    """Count the hash buckets of each word and its 3- to 5-character n-grams, including word boundary markers."""

    def hash_ngram(ngram: str) -> int:
        value = 1
        for character in ngram:
            value = (value + ord(character)) * 0x9E3779B1 % 2**32
        return value

    hashes = []
    for word in (
        f"\0{word}\0"
        for word in re.findall(r"[a-z0-9@$*\x80-\U0010ffff]+", text.lower())
    ):
        ngram_hashes = {
            size: [hash_ngram(word[i : i + size]) for i in range(len(word) - size + 1)]
            for size in (3, 4, 5)
        }
        hashes += [
            *ngram_hashes[3],
            *ngram_hashes[4],
            *ngram_hashes[5],
            sum(value**2 for value in ngram_hashes[3]) * 0x9E3779B1 % 2**32,
        ]
    return Counter(value >> 12 for value in hashes if value >> 12)


def test_trains_all_observed_subwords_and_scores_mean_embeddings(spark, model):
    assert (
        set(model.buckets) == set(reference_ngram_counts(" ".join(TEXTS)))
        and model.embeddings.any(axis=1).all()
    )
    texts = [*TEXTS[:8], "A d1mw*t, ÉAU!", "x"]
    vectors = dict(zip(model.buckets, model.embeddings))
    for text, row in zip(
        texts, score_toxicity(documents(spark, texts), model).collect()
    ):
        subword_vectors = [
            vectors.get(bucket, np.zeros(len(model.weights)))
            for bucket in reference_ngram_counts(text).elements()
        ]
        clean_logit, toxic_logit = (
            np.mean(subword_vectors, axis=0, dtype=float) @ model.weights + model.bias
        )
        assert row.score == pytest.approx(
            1 / (1 + np.exp(clean_logit - toxic_logit)), rel=1e-3
        )


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    texts = ["a bad word", "", "a good word, a word"]
    targets = np.array([1, 0, 0])
    bags = [
        block._replace(columns=block.columns % 7)
        for block in build_subword_bags([text.encode() for text in texts])
    ]
    counts = np.array(
        [
            np.bincount(
                [b % 7 for b in reference_ngram_counts(text).elements()], minlength=7
            )
            for text in texts
        ]
    )
    parameters = embeddings, weights, bias = [
        rng.normal(size=shape) for shape in [(3, 7), (3, 2), 2]
    ]

    def compute_loss() -> float:
        logits = (
            counts
            / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            @ embeddings.T
            @ weights
            + bias
        )
        return np.mean(np.logaddexp(*logits.T) - logits[range(3), targets])

    for values, gradient in zip(parameters, loss_gradients(bags, targets, *parameters)):
        for index in np.ndindex(values.shape):
            baseline_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_held_out_documents_are_classified_correctly_without_label_leakage(
    spark, tmp_path
):
    corrupted_labels = make_labels_table(
        [(doc_id, 1, toxic ^ is_held_out(doc_id)) for doc_id, _, toxic in LABELS]
    )
    actual = (
        toxicity(spark, write_data_dir(tmp_path, TEXTS, labels=corrupted_labels))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.held_out, row.predicted) for row in actual] == [
        (is_held_out(n), toxic) for n, _, toxic in LABELS
    ]
    assert all(row.score < 0.1 or row.score > 0.9 for row in actual)


def test_detects_unseen_misspellings(spark, model):
    suffixes = [
        "dimwitt NINCOMP00P",
        "bufffoons numskul",
        "nincompooop dimmwit",
        "window garden",
    ]
    texts = [
        f"{generate_text(900 + i, 25)} {suffix}" for i, suffix in enumerate(suffixes)
    ]
    assert [
        row.predicted
        for row in score_toxicity(documents(spark, texts), model).collect()
    ] == [1, 1, 1, 0]


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark, model):
    long_text = generate_text(1, 60_000)
    rows = [
        (0, None),
        (1, ""),
        (None, "?!"),
        (3, long_text),
        (4, long_text + " buffoon" * 6000),
        (5, "😀"),
        (5, "😀"),
    ]
    actual = score_toxicity(documents(spark, rows), model).collect()
    assert [row.predicted for row in actual] == [0, 0, 0, 0, 1, 0, 0] and actual[
        5
    ] == actual[6]
    assert 0 < actual[0].score == actual[1].score == actual[2].score


def test_stratified_sample_is_bounded_and_balanced(spark):
    sample = stratified_sample(
        documents(spark, TEXTS), labels(spark, LABELS), "toxic", 100
    )
    sampled_labels = [row.label for row in sample.rows.collect()]
    assert (
        len(sampled_labels) == 100
        and 35 <= sum(sampled_labels) <= 65
        and sample.label_counts == {0: 300, 1: 100}
    )


@pytest.mark.parametrize(("rows", "score"), [([], 0.5), ([(0, 1, 0), (1, 1, 0)], 0.25)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, rows, score):
    documents_df = documents(spark, ["one", "two"])
    actual = score_toxicity(
        documents_df, train_toxicity_model(documents_df, labels(spark, rows))
    ).collect()
    assert [row.score for row in actual] == pytest.approx([score] * 2)
    assert [row.predicted for row in actual] == [score == 0.5] * 2


def test_long_text_without_whitespace_is_not_truncated(spark, model):
    long_text = generate_text(1, 120_000).replace(" ", ",")
    actual = score_toxicity(
        documents(spark, [long_text, long_text + ",buffoon" * 12_000]), model
    ).collect()
    assert [row.predicted for row in actual] == [0, 1]


def test_empty_input_returns_no_scores(spark, model):
    assert score_toxicity(documents(spark, []), model).isEmpty()
