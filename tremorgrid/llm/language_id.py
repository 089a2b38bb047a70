"""Language identification by mixture inference.

Each document is modelled as a mixture: every 32-byte span comes from one language, whose byte n-gram frequencies give
the span's likelihood. Expectation-maximisation (EM) estimates the document's proportions over all languages. Forward
selection then adds languages in order of proportion, refits the mixture each time, and keeps the set with the best
likelihood after a per-language penalty. A background component with a uniform n-gram distribution absorbs noise and
unknown scripts.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, struct

from tremorgrid.llm.blocks import (
    get_lengths,
    iter_part_blocks,
    find_run_starts,
    apply_text_udf,
)
from tremorgrid.llm.corpus import evaluate_once, doc_id, text_bytes, text_or_empty
from tremorgrid.llm.learning import softmax
from tremorgrid.llm.ngrams import MAX_ORDER, hash_byte_ngrams
from tremorgrid.reporting import log

UNDETERMINED = "und"
# Exceeds the number of languages with a written corpus, so only a corrupt ``lang`` column has more distinct values.
MAX_LANGUAGES = 4096
MIN_SCORE = 0.6
LANGUAGE_PENALTY = 1.0
# EM has converged once no proportions can improve the log-likelihood by more than this per span.
TOLERANCE = 1e-4
_NGRAM_ORDERS = (2, 3, 4)
# Each language gets 2**_BITS n-gram hash buckets, or fewer if the model would otherwise exceed 64 MB.
_BITS, _MODEL_BITS = 17, 24
_SPAN_BYTES = 32
_SMOOTHING = 0.1
_EPSILON = 1e-30
# Map non-letter ASCII characters to byte 0, since they carry no language signal.
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
)
_RESULT_SCHEMA = "struct<lang_pred: string, score: double, languages: array<struct<lang: string, proportion: double>>>"


class LanguageModel(NamedTuple):
    """Sorted language names and, for each, the log-likelihood ratio of every n-gram bucket against the background."""

    languages: list[str]
    log_ratios: np.ndarray


def fit_language_model(
    examples: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a model from full-text n-gram counts per ``lang``, ignoring rows with a null ``lang`` or no letters.

    Beyond 128 languages, each gets fewer hash buckets, so the model stays within 64 MB. If ``lang`` has more than
    ``max_languages`` distinct values, only the most frequent are kept and a warning is logged.
    """
    examples = examples.select(
        col("lang").cast("string").alias("lang"), text_bytes()
    ).where("lang IS NOT NULL")
    top_langs = (
        examples.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(top_langs) > max_languages:
        log.warning(
            "lang has over %d values, and those from %r on are too rare.",
            max_languages,
            top_langs.pop().lang,
        )
    names = sorted(row.lang for row in top_langs)
    bits = min(_BITS, _MODEL_BITS - (len(names) - 1).bit_length())
    counts_df = examples.mapInArrow(
        partial(_count_ngrams, names, bits), "language int, bucket int, count bigint"
    )
    totals_df = counts_df.groupBy("language", "bucket").agg(
        F.sum("count").cast("float").alias("count")
    )
    grouped_df = totals_df.groupBy("language").agg(
        collect_list(struct("bucket", "count")).alias("seen")
    )
    counts_table = (
        grouped_df.select("language", "seen.bucket", "seen.count")
        .toArrow()
        .sort_by("language")
    )
    log_ratios = np.zeros((len(counts_table), 1 << bits), np.float32)
    for row, buckets, counts in zip(
        log_ratios, counts_table["bucket"], counts_table["count"]
    ):
        row[buckets.values] = counts.values
        # Smoothing with a fixed background weight penalises unseen n-grams equally in every language. Divide by the
        # sum of the orders because each byte appears in that many n-grams, which are highly correlated.
        row[1:] = np.log((1 - _SMOOTHING) * row[1:] / row.mean() + _SMOOTHING) / sum(
            _NGRAM_ORDERS
        )
    return LanguageModel(
        [names[lang_index] for lang_index in counts_table["language"].to_pylist()],
        log_ratios,
    )


def predict_language(model: LanguageModel, penalty: float = LANGUAGE_PENALTY) -> Column:
    """Return a struct column of ``lang_pred``, ``score`` and ``languages``, computed over the full ``text``.

    ``languages`` lists the selected languages and their proportions, largest first. Each additional language must
    improve the log-likelihood by ``penalty`` times the log of the text length. ``lang_pred`` is the top language, and
    ``score`` is its proportion times the probability that its spans belong to no other language. Ties are broken by
    name. The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.

    Texts are processed in blocks, but span likelihoods still need about one byte per input byte per language.
    """
    return apply_text_udf(partial(_identify_batch, model, penalty), _RESULT_SCHEMA)


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Return ``doc_id`` and the :func:`predict_language` fields for every row. Null and duplicate ids pass through."""
    predictions_df = documents.select(
        doc_id(), evaluate_once(predict_language(model, penalty)).alias("found")
    )
    return predictions_df.select("doc_id", "found.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` in a ``wanted`` language (any by default).

    Texts that are null or have no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return documents.where(text_or_empty().rlike(r"\p{L}"))
    prediction = predict_language(model)
    allowed_langs = set(model.languages if wanted is None else wanted) - {UNDETERMINED}
    return documents.where(
        (prediction["score"] >= min_score)
        & prediction["lang_pred"].isin(sorted(allowed_langs))
    )


def fit_mixture_proportions(
    likelihoods: np.ndarray,
    span_counts: np.ndarray,
    allowed: np.ndarray,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a batch of mixtures by expectation-maximisation and return their proportions and log-likelihoods.

    ``likelihoods`` has shape (components, spans), and ``span_counts`` gives each document's number of consecutive
    columns. ``allowed`` is a (components, documents) mask of the components each document may use.

    Each iteration multiplies every proportion by a factor, and the log of the largest factor bounds the remaining
    log-likelihood gain per span. Each document iterates until that is within ``tolerance``, with no iteration limit.
    """
    proportions = allowed / allowed.sum(axis=0)
    log_likelihoods = np.zeros(len(span_counts))
    active = np.arange(len(span_counts))
    while len(active):
        starts = np.cumsum(span_counts) - span_counts
        current = proportions[:, active]
        evidence = np.einsum(
            "ij,ij->j", np.repeat(current, span_counts, axis=1), likelihoods
        )
        factors = (
            np.add.reduceat(likelihoods / evidence, starts, axis=1)
            / span_counts
            * allowed
        )
        unconverged = factors.max(axis=0) > np.exp(tolerance)
        # Clamp proportions so that they can recover and never decay into denormal floats, which are very slow.
        proportions[:, active] = np.where(
            unconverged, np.maximum(current * factors, _EPSILON) * allowed, current
        )
        if not unconverged.all():
            log_likelihoods[active] = np.add.reduceat(np.log(evidence), starts)
            likelihoods = likelihoods.compress(
                np.repeat(unconverged, span_counts), axis=1
            )
            active = active[unconverged]
            span_counts = span_counts[unconverged]
            allowed = allowed[:, unconverged]
    return proportions, log_likelihoods


def select_mixtures(
    log_likelihoods: np.ndarray, span_counts: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return each document's proportions over the set with the best log-likelihood after a per-component penalty."""
    likelihoods = np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), np.log(_EPSILON)),
        dtype=np.float64,
    )
    all_components = np.ones((len(likelihoods), len(span_counts)), bool)
    unrestricted, upper_bounds = fit_mixture_proportions(
        likelihoods, span_counts, all_components
    )
    ranks = np.argsort(np.argsort(-unrestricted, axis=0, kind="stable"), axis=0)
    selected, best_scores = fit_mixture_proportions(
        likelihoods, span_counts, ranks == 0
    )
    for num_extra in range(1, len(likelihoods)):
        # The full mixture's likelihood is an upper bound for any subset, so most documents need no refit.
        can_improve = (
            upper_bounds + TOLERANCE * span_counts - num_extra * penalties > best_scores
        )
        if not can_improve.any():
            break
        span_likelihoods = likelihoods[:, np.repeat(can_improve, span_counts)]
        fitted, scores = fit_mixture_proportions(
            span_likelihoods,
            span_counts[can_improve],
            ranks[:, can_improve] <= num_extra,
        )
        scores -= num_extra * penalties[can_improve]
        selected[:, can_improve] = np.where(
            scores > best_scores[can_improve], fitted, selected[:, can_improve]
        )
        best_scores[can_improve] = np.maximum(scores, best_scores[can_improve])
    return selected


def _identify_batch(
    model: LanguageModel, penalty: float, texts: list[bytes]
) -> list[tuple]:
    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    valid_indices = [index for index, text in enumerate(texts) if _has_letter(text)]
    if not valid_indices or not model.languages:
        return predictions
    text_indices, log_likelihoods = _span_log_likelihoods(
        model, [texts[index] for index in valid_indices]
    )
    starts = find_run_starts(text_indices)
    span_counts = np.bincount(text_indices)
    proportions = select_mixtures(
        log_likelihoods, span_counts, penalty * np.log(span_counts * _SPAN_BYTES)
    )

    # If only the background component is selected, fall back to the most likely language with a score of 0.
    fallback = np.add.reduceat(log_likelihoods[:-1], starts, axis=1).argmax(axis=0)
    primary = np.where(
        proportions[:-1].any(axis=0), proportions[:-1].argmax(axis=0), fallback
    )
    responsibilities = softmax(
        log_likelihoods + np.log(proportions + _EPSILON)[:, text_indices], axis=0
    )
    primary_weights = responsibilities[
        primary[text_indices], np.arange(len(text_indices))
    ]
    confidence = softmax(
        np.add.reduceat(log_likelihoods * primary_weights, starts, axis=1), axis=0
    )
    scores = np.clip(proportions * confidence, 0, 1)[primary, np.arange(len(primary))]
    for index, lang_index, score, weights in zip(
        valid_indices, primary.tolist(), scores.tolist(), proportions.T.tolist()
    ):
        mixture = sorted(
            (pair for pair in zip(model.languages, weights) if pair[1] > 0),
            key=lambda pair: -pair[1],
        )
        predictions[index] = (model.languages[lang_index], score, mixture)
    return predictions


def _span_log_likelihoods(
    model: LanguageModel, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and log-likelihoods of each span with letters: one row per language, then background."""
    text_indices = []
    columns = []
    bits = model.log_ratios.shape[1].bit_length() - 1
    for indices, parts in iter_part_blocks(texts):
        padded = [_normalize_text(part) for part in parts]
        data = b"".join(padded)
        buckets = [hash_byte_ngrams(data, order, bits) for order in _NGRAM_ORDERS]
        span_scores = np.zeros(
            (len(model.languages) + 1, len(data) // _SPAN_BYTES), np.float32
        )
        for row, log_ratios in zip(span_scores, model.log_ratios):
            row[:] = np.einsum(
                "ij->i", sum(map(log_ratios.take, buckets)).reshape(-1, _SPAN_BYTES)
            )
        has_letters = (
            np.frombuffer(data, np.uint64).reshape(-1, _SPAN_BYTES // 8).any(axis=1)
        )
        text_indices.append(
            np.repeat(indices, get_lengths(padded) // _SPAN_BYTES)[has_letters]
        )
        columns.append(span_scores.compress(has_letters, axis=1))
    return np.concatenate(text_indices), np.hstack(columns)


def _normalize_text(part: bytes) -> bytes:
    """Lowercase, zero out ASCII non-letters and zero-pad to whole spans so no n-gram crosses into the next text."""
    letters = part.decode(errors="replace").lower().encode().translate(_LETTER_BYTES)
    return (
        b"\0"
        + letters
        + bytes(MAX_ORDER - 1 + -(len(letters) + MAX_ORDER) % _SPAN_BYTES)
    )


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _count_ngrams(
    names: list[str], bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts_by_lang = {}
    for batch in batches:
        lang_indices = pc.index_in(batch["lang"], pa.array(names, pa.string()))
        for lang_index in lang_indices.unique().drop_null().to_pylist():
            counts = counts_by_lang.setdefault(
                lang_index, np.zeros(1 << bits, np.int64)
            )
            texts = (
                text.as_py()
                for text in batch["text"].filter(pc.equal(lang_indices, lang_index))
            )
            for _, parts in iter_part_blocks(filter(_has_letter, texts)):
                data = b"".join(map(_normalize_text, parts))
                for order in _NGRAM_ORDERS:
                    np.add.at(counts, hash_byte_ngrams(data, order, bits), 1)
    for lang_index, counts in counts_by_lang.items():
        buckets = np.flatnonzero(counts[1:]).astype(np.int32) + 1
        yield pa.record_batch(
            {
                "language": np.full_like(buckets, lang_index),
                "bucket": buckets,
                "count": counts[buckets],
            }
        )
