"""Test language predictions for held-out documents, and languages and proportions for mixed-language documents."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    write_data_dir,
    documents,
    is_held_out,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows
from tremorgrid.llm.language_id import (
    identify_languages,
    filter_by_language,
    fit_language_model,
    fit_mixture_proportions,
    select_mixtures,
)
from tremorgrid.llm.queries import language_id

TRAINING_EXAMPLES = [
    (doc_id, generate_text(doc_id, 60, lang), lang)
    for doc_id, lang in enumerate(list(SYLLABLES) * 25)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(
            spark,
            [*TRAINING_EXAMPLES, (200, "unlabelled", None), (201, "12 + 3", "none")],
        )
    )


def test_held_out_documents_are_classified_correctly_and_excluded_from_training(
    spark, tmp_path
):
    mislabelled_rows = [
        (doc_id, text, "xx" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in TRAINING_EXAMPLES
    ]
    predictions_df = language_id(
        spark, write_data_dir(tmp_path, mislabelled_rows)
    ).select("doc_id", "held_out", "lang_pred")
    assert_same_rows(
        predictions_df,
        [(doc_id, is_held_out(doc_id), lang) for doc_id, _, lang in TRAINING_EXAMPLES],
    )


def test_detects_languages_and_proportions_in_mixed_documents(spark, model):
    parts = {
        lang: generate_text(500, num_words, lang)
        for lang, num_words in (("fr", 30_000), ("en", 20_000), ("de", 5000))
    }
    texts = [" ".join(reversed(parts.values())), generate_text(501, 300, "es") + " ing"]
    mixed, mostly_spanish = identify_languages(documents(spark, texts), model).collect()
    proportions = {
        lang: len(part.encode()) / len(texts[0].encode())
        for lang, part in parts.items()
    }
    assert [component.lang for component in mixed.languages] == list(parts)
    assert dict(mixed.languages) == pytest.approx(proportions, abs=0.01)
    assert (mixed.lang_pred, mixed.score) == (
        "fr",
        pytest.approx(proportions["fr"], abs=0.01),
    )
    assert dict(mostly_spanish.languages) == {"es": 1.0}


def test_high_penalty_selects_single_language(spark, model):
    mixed_docs = documents(
        spark, [generate_text(1, 60, "de") + " " + generate_text(1, 20, "es")]
    )
    assert [
        len(identify_languages(mixed_docs, model, penalty).first().languages)
        for penalty in (1, 1000)
    ] == [2, 1]


def fit_reference_mixture(likelihoods: np.ndarray) -> tuple[float, np.ndarray]:
    proportions = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(2000):
        proportions *= (likelihoods / (proportions @ likelihoods)).mean(axis=1)
    return np.log(proportions @ likelihoods).sum(), proportions


def test_likelihood_converges_monotonically_within_tolerance_for_similar_languages():
    likelihoods = 1 + 0.4 * np.random.default_rng(0).random((3, 50))
    sizes = np.array([1, 9, 40])
    reference_optima = [
        fit_reference_mixture(spans)[0]
        for spans in np.split(likelihoods, [1, 10], axis=1)
    ]
    tolerances = 10.0 ** -np.arange(7)
    log_likelihoods = [
        fit_mixture_proportions(likelihoods, sizes, np.ones((3, 3), bool), tolerance)[1]
        for tolerance in tolerances
    ]
    assert (np.diff(log_likelihoods, axis=0) >= -1e-12).all() and (
        log_likelihoods + np.outer(tolerances, sizes) >= reference_optima
    ).all()


def test_selected_languages_match_exhaustive_subset_search():
    rng = np.random.default_rng(1)
    true_languages = [rng.choice(4, 60, p=rng.dirichlet([0.3] * 4)) for _ in range(12)]
    doc_log_likelihoods = [
        rng.normal(size=(4, 60)) + 3 * np.eye(4)[:, languages]
        for languages in true_languages
    ]
    mixtures = select_mixtures(
        np.hstack(doc_log_likelihoods), np.full(12, 60), np.full(12, 4.0)
    )
    for log_likelihoods, proportions in zip(doc_log_likelihoods, mixtures.T):
        subsets = [
            list(subset)
            for size in range(1, 5)
            for subset in combinations(range(4), size)
        ]
        best_subset = max(
            subsets,
            key=lambda subset: fit_reference_mixture(np.exp(log_likelihoods[subset]))[0]
            - 4 * len(subset),
        )
        assert np.flatnonzero(proportions).tolist() == best_subset
        assert proportions[best_subset] == pytest.approx(
            fit_reference_mixture(np.exp(log_likelihoods[best_subset]))[1], abs=1e-3
        )
    assert len(set((mixtures > 0).sum(axis=0))) >= 3


def test_noisy_language_labels_are_all_learned_or_capped_with_warning(spark, caplog):
    docs = documents(
        spark,
        [
            *TRAINING_EXAMPLES,
            *[(200 + n, f"stray {'qxv' * n}", f"junk {n}") for n in range(300)],
        ],
    )
    noisy_model = fit_language_model(docs)
    assert (
        len(noisy_model.languages) == 304
        and noisy_model.log_ratios.nbytes <= 64 << 20
        and not caplog.text
    )
    predictions_df = identify_languages(
        documents(spark, TRAINING_EXAMPLES), noisy_model
    ).select("doc_id", "lang_pred")
    assert_same_rows(
        predictions_df, [(doc_id, lang) for doc_id, _, lang in TRAINING_EXAMPLES]
    )
    assert (
        fit_language_model(docs, max_languages=4).languages == sorted(SYLLABLES)
        and "too rare" in caplog.text
    )


def test_ties_are_broken_by_language_name(spark):
    duplicate_docs = documents(
        spark, [(0, generate_text(0, 50), "second"), (1, generate_text(0, 50), "first")]
    )
    prediction = identify_languages(
        duplicate_docs, fit_language_model(duplicate_docs)
    ).first()
    assert (prediction.lang_pred, prediction.score, dict(prediction.languages)) == (
        "first",
        pytest.approx(0.5),
        {"first": 1.0},
    )


def test_long_text_without_whitespace_is_not_truncated(spark, model):
    text = (
        f"{generate_text(1, 50_000, 'de')} {generate_text(1, 150_000, 'fr')}".replace(
            " ", ","
        )
    )
    assert list(
        dict(identify_languages(documents(spark, [text]), model).first().languages)
    ) == ["fr", "de"]


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 … ½ 😀"),
        (None, "q"),
        (5, "完全に別の文字です"),
        (5, "完全に別の文字です"),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert model.languages == sorted(SYLLABLES) and predictions[4] == predictions[5]
    assert [tuple(row) for row in predictions[:3]] == [
        (doc_id, "und", 0.0, []) for doc_id in (1, 2, 3)
    ]
    assert all(
        row.lang_pred in SYLLABLES and 0 <= row.score < 0.65 for row in predictions[3:]
    )


def test_filter_keeps_monolingual_documents_unchanged(spark, model):
    docs = documents(
        spark,
        [
            generate_text(7, 50),
            generate_text(7, 50, "de"),
            generate_text(7, 60) + " " + generate_text(7, 50, "de"),
            None,
            "404",
        ],
    )
    assert collect_rows(filter_by_language(docs, model)) == collect_rows(docs)[:2]
    assert (
        collect_rows(filter_by_language(docs, model, wanted=["de"]))
        == collect_rows(docs)[1:2]
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_docs = documents(spark, [])
    docs = documents(spark, ["words", "404"])
    empty_model = fit_language_model(empty_docs)
    assert collect_rows(identify_languages(docs, empty_model)) == [
        (0, "und", 0.0, []),
        (1, "und", 0.0, []),
    ]
    assert (
        filter_by_language(docs, empty_model).count() == 1
        and identify_languages(empty_docs, model).isEmpty()
    )
