"""Tests that fitted sampling rates meet each domain's token target and that resampling follows those rates."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    write_data_dir,
    documents,
    make_labels_table,
    generate_text,
)
from tremorgrid.llm import mixing
from tremorgrid.llm.domains import UNLABELLED, fit_domain_model
from tremorgrid.llm.mixing import fit_mixture, resample, compute_target_totals
from tremorgrid.llm.queries import (
    domain_mixing,
    mixed_documents,
    quality_language_mixture,
)

LANGUAGES = ["en"] * 6 + ["de"] * 3 + ["fr"]
MONOLINGUAL_ROWS = [
    (doc_id, generate_text(doc_id, 20 + doc_id % 60, lang), lang)
    for doc_id, lang in enumerate(LANGUAGES * 60)
]
MULTILINGUAL_ROWS = [
    (600 + i, f"{generate_text(i, 30)} {generate_text(i, 10 + i, 'fr')}", None)
    for i in range(40)
]
EDGE_CASE_ROWS = [
    (700, None),
    (701, ""),
    (None, generate_text(1, 30, "de")),
    MONOLINGUAL_ROWS[9],
    MONOLINGUAL_ROWS[9],
]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, MONOLINGUAL_ROWS + MULTILINGUAL_ROWS + EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def model(corpus):
    return fit_domain_model(
        corpus, corpus.where("doc_id % 3 = 0").selectExpr("doc_id", "lang AS domain")
    )


def test_rates_meet_targets_and_resampling_follows_rates(corpus, model):
    mixture = fit_mixture(
        corpus, model, {"en": 1, "de": 6, "fr": 3, "absent": 5}, max_rate=3
    )
    rows = mixture.rates.collect()
    tokens, posteriors, rates, copies = map(np.array, zip(*(row[1:] for row in rows)))
    assert tokens.sum() == sum(
        len((row[1] or "").split())
        for row in MONOLINGUAL_ROWS + MULTILINGUAL_ROWS + EDGE_CASE_ROWS
    )
    assert rates.min() >= 0 and rates.max() <= 3 and (np.abs(copies - rates) < 1).all()
    assert rates * tokens @ posteriors / tokens.sum() == pytest.approx(
        [0.6, 0.1, 0.3], rel=2e-3
    )
    assert copies * tokens @ posteriors / tokens.sum() == pytest.approx(
        [0.6, 0.1, 0.3], abs=0.04
    )

    predicted_domains = {
        row.doc.doc_id: model.domains[np.argmax(row.posteriors)] for row in rows
    }
    assert (
        all(predicted_domains[doc_id] == lang for doc_id, _, lang in MONOLINGUAL_ROWS)
        and (posteriors.max(axis=1) < 0.8).sum() >= 3
    )

    sampled_df = resample(corpus, mixture)
    expected_counts = Counter()
    for row in rows:
        expected_counts[row.doc.doc_id] += row.copies
    assert (
        sampled_df.columns == corpus.columns
        and Counter(row.doc_id for row in sampled_df.collect()) == expected_counts
    )


def test_approximates_unreachable_targets_and_warns(corpus, model, caplog):
    mixture = fit_mixture(corpus, model, {"en": 1, "de": 1, "fr": 8}, max_rate=2)
    assert (
        mixture.expected["fr"] == pytest.approx(2 * mixture.found["fr"], rel=0.05)
        and "instead of" in caplog.text
    )


@pytest.mark.parametrize("common", [100, 2000])
def test_upsamples_rare_domain_to_target(spark, caplog, common):
    rows = [
        (doc_id, generate_text(doc_id, 80, lang), lang)
        for doc_id, lang in enumerate(["de"] * 4 + ["en"] * common)
    ]
    input_df = documents(spark, rows)
    labels = make_labels_table([(doc_id, 1, 0) for doc_id, *_ in rows])
    mixture = quality_language_mixture(input_df, spark.createDataFrame(labels))
    assert (
        mixture.expected == pytest.approx(mixture.wanted, rel=1e-3)
        and "instead of" not in caplog.text
    )
    lang_counts = Counter(row.lang for row in resample(input_df, mixture).collect())
    assert lang_counts["de"] / len(rows) == pytest.approx(1 / 3, abs=0.04)


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares exactly with the Lawson-Hanson active-set method."""
    solution = np.zeros(matrix.shape[1])
    while (neg_gradient := matrix.T @ (target - matrix @ solution)).max() > 1e-7:
        free_mask = (solution > 0) | (
            np.arange(len(neg_gradient)) == neg_gradient.argmax()
        )
        while True:
            trial = np.zeros_like(solution)
            trial[free_mask] = np.linalg.lstsq(matrix[:, free_mask], target)[0]
            if trial.min() >= 0:
                break
            solution += np.min(solution[trial < 0] / (solution - trial)[trial < 0]) * (
                trial - solution
            )
            free_mask = solution > 1e-12
        solution = trial
    return solution


@pytest.mark.parametrize("is_reachable", [True, False])
def test_fit_matches_exact_solver_for_extreme_targets(
    corpus, model, caplog, monkeypatch, is_reachable
):
    monkeypatch.setattr(mixing, "_STEPS_BETWEEN_STORES", 4)
    low_confidence_model = model._replace(
        weights=model.weights / 8, bias=model.bias / 8
    )
    tokens, posteriors = map(
        np.array,
        zip(
            *(
                row[1:3]
                for row in fit_mixture(corpus, low_confidence_model, {}).rates.collect()
            )
        ),
    )
    # The reachable target can only be met by the 12 documents with the highest French posterior.
    top_french_indices = np.argsort(posteriors[:, 2])[-12:]
    weights = (
        tokens[top_french_indices] @ posteriors[top_french_indices]
        if is_reachable
        else [5, 0, 5]
    )
    mixture = fit_mixture(
        corpus, low_confidence_model, dict(zip(model.domains, weights))
    )

    contributions = posteriors.T * tokens
    target_totals = np.array(list(mixture.wanted.values()))
    whitening = np.linalg.inv(np.linalg.cholesky(contributions @ posteriors))
    optimal_totals = contributions @ nonnegative_least_squares(
        whitening @ contributions, whitening @ target_totals
    )
    rates = np.array([row.rate for row in mixture.rates.collect()])
    assert (
        contributions @ rates == pytest.approx(optimal_totals, rel=2e-3)
        and ("instead of" in caplog.text) != is_reachable
    )


def test_queries_group_unweighted_languages_and_agree_on_copy_counts(spark, tmp_path):
    rows = MONOLINGUAL_ROWS[:100] + [
        (100 + i, generate_text(i, 30, "es"), f"odd {i}") for i in range(300)
    ]
    data_dir = write_data_dir(
        tmp_path,
        rows,
        labels=make_labels_table([(doc_id, 1, 0) for doc_id, *_ in rows]),
    )
    results = domain_mixing(spark, data_dir).orderBy("doc_id").collect()
    assert [row.domain for row in results] == LANGUAGES * 10 + ["other"] * 300
    sampled_counts = Counter(
        row.doc_id for row in mixed_documents(spark, data_dir).collect()
    )
    assert sampled_counts == Counter({row.doc_id: row.copies for row in results})


def test_breaks_domain_ties_alphabetically(spark, tmp_path):
    rows = [(0, "same", "fr"), (1, "same", "de")]
    results = domain_mixing(
        spark,
        write_data_dir(
            tmp_path, rows, labels=make_labels_table([(0, 1, 0), (1, 1, 0)])
        ),
    ).collect()
    assert [(row.domain, dict(row.posteriors)) for row in results] == [
        ("de", {"de": 0.5, "fr": 0.5})
    ] * 2


def test_supports_300_domains(spark):
    input_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 20), None, f"site {doc_id}")
            for doc_id in range(300)
        ],
    )
    site_model = fit_domain_model(
        input_df, input_df.selectExpr("doc_id", "source AS domain")
    )
    assert (
        len(site_model.domains) == 300
        and resample(input_df, fit_mixture(input_df, site_model, {})).count() == 300
    )


def test_unweighted_domain_keeps_its_share():
    assert compute_target_totals(
        np.array([70.0, 10, 20]), np.array([1, 3, np.nan])
    ).tolist() == [20, 60, 20]


@pytest.mark.parametrize("texts", [[], [None, generate_text(1, 60_000), "é" * 400_000]])
def test_resampling_without_labels_preserves_row_count(spark, texts):
    input_df = documents(spark, texts)
    model = fit_domain_model(
        input_df, input_df.selectExpr("doc_id", "source AS domain")
    )
    assert model.domains == [UNLABELLED] and resample(
        input_df, fit_mixture(input_df, model, {"en": 1})
    ).count() == len(texts)
