"""A domain classifier, trained on a labelled table, that predicts a posterior over domains for each text.

The features are the square roots of hashed byte-bigram frequencies, which capture language, script, case and markup.
A softmax regression maps them to probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tremorgrid.llm.blocks import (
    get_lengths,
    lists_to_matrix,
    iter_part_blocks,
    apply_text_udf,
)
from tremorgrid.llm.learning import fit_softmax, softmax
from tremorgrid.llm.ngrams import hash_byte_ngrams
from tremorgrid.llm.sampling import stratified_sample

# Each example is collected to the driver as 4 kB of features, regardless of text length.
MAX_EXAMPLES = 4000
UNLABELLED = "unlabelled"
_HASH_BITS = 10
_TRAINING_STEPS = 150
_LEARNING_RATE = 0.2
_WEIGHT_DECAY = 1e-5


class DomainModel(NamedTuple):
    """Sorted domain labels and softmax regression parameters, with one column per domain."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray


def fit_domain_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DomainModel:
    """Fit the classifier on at most ``max_examples`` documents that have a ``domain`` in ``labels``, joined on ``doc_id``.

    Any column can serve as the domain, such as a trusted source name. The domains are its distinct values in the
    sample, and mixing cost is quadratic in their number. With no usable labels, the only domain is ``unlabelled``.
    """
    labels = labels.select("doc_id", col("domain").cast("string").alias("domain"))
    sample = stratified_sample(documents, labels, "domain", max_examples)
    features_col = apply_text_udf(
        lambda texts: list(_extract_features(texts)), "array<float>"
    )
    examples = (
        sample.rows.select("doc_id", "label", features_col.alias("profile"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(examples):
        return DomainModel(
            [UNLABELLED], np.zeros((1 << _HASH_BITS, 1), np.float32), np.zeros(1)
        )
    domains, class_ids, sample_counts = np.unique(
        examples["label"].to_pylist(), return_inverse=True, return_counts=True
    )
    features = lists_to_matrix(examples["profile"])
    weights, bias = fit_softmax(
        features,
        np.eye(len(domains), dtype=np.float32)[class_ids],
        _TRAINING_STEPS,
        _LEARNING_RATE,
        _WEIGHT_DECAY,
    )
    # Correct the class prior, since stratified sampling oversamples rare domains.
    bias += np.log([sample.label_counts[domain] for domain in domains] / sample_counts)
    return DomainModel(domains.tolist(), weights, bias)


def domain_posteriors(model: DomainModel) -> Column:
    """Return an array of per-domain probabilities computed from the full ``text``, treating null as empty."""
    return apply_text_udf(
        lambda texts: list(
            softmax(_extract_features(texts) @ model.weights + model.bias)
        ),
        "array<double>",
    )


def _extract_features(texts: list[bytes]) -> np.ndarray:
    counts = np.zeros(len(texts) << _HASH_BITS)
    for text_indexes, parts in iter_part_blocks(texts):
        # Prefix each part with a zero byte so that no bigram spans two texts.
        buckets = hash_byte_ngrams(b"\0".join([b"", *parts]), 2, _HASH_BITS)
        counts += np.bincount(
            buckets + np.repeat(text_indexes << _HASH_BITS, get_lengths(parts) + 1),
            minlength=len(counts),
        )
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
