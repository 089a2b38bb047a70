"""Toxicity scoring with a bag of subword embeddings.

Each text is represented as a bag of its words and their character n-grams, hashed into buckets with learned
embeddings. The embeddings are mean-pooled and fed to a linear softmax classifier, and both are trained jointly. A
misspelling unseen in training shares most n-grams with the original word, so it gets a similar score.
"""

from __future__ import annotations

from functools import partial
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from tremorgrid.llm.blocks import (
    get_lengths,
    iter_part_blocks,
    find_run_starts,
    lengths_to_offsets,
    apply_text_udf,
)
from tremorgrid.llm.corpus import doc_id, text_bytes
from tremorgrid.llm.learning import Adam
from tremorgrid.llm.sampling import stratified_sample

MAX_EXAMPLES = 6000
MAX_EXAMPLE_BYTES = 32 << 20
THRESHOLD = 0.5
_SHORTEST, _LONGEST = 3, 5
_HASH_BITS = 20
# _EVEN_EVIDENCE is the log-likelihood ratio, in nats, at which a subword has a 50% chance of being informative.
_STRENGTH_POWER, _EVEN_EVIDENCE = 0.75, 6.0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Map ASCII separators to 0. Digits and symbols used as letter substitutes remain part of a word.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() or byte in b"@$*" else 0
    for byte in range(256)
)


class TrainingConfig(NamedTuple):
    """Model size and training hyperparameters.

    Every observed subword gets an embedding. Weight decay is stronger for subwords whose presence depends less on the
    label, which keeps the many rare subwords from overfitting. Each step processes ``batch_bytes`` of text.
    """

    dimensions: int = 8
    steps: int = 80
    batch_bytes: int = 2 << 20
    rate: float = 0.1
    weight_decay: float = 1e-5
    seed: int = 0


class SubwordModel(NamedTuple):
    """The ``embeddings`` of the subword ``buckets`` seen in training, and the clean/toxic softmax parameters."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train on the full texts of a sample of documents, joined by ``doc_id`` to the ``toxic`` flag in ``labels``.

    The sample is class-balanced and limited to ``max_examples`` rows and ``max_bytes`` of text. Null labels are
    ignored. If either class has no examples, every text is scored with the smoothed fraction of toxic labels.
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    sample = stratified_sample(documents, labels, "toxic", max_examples)
    sizes = sample.rows.select(
        "doc_id", "turn", octet_length("text").alias("size")
    ).where(col("size") <= max_bytes)
    running_size = F.sum("size").over(Window.orderBy("turn", "doc_id"))
    in_budget = broadcast(
        sizes.withColumn("size", running_size)
        .where(col("size") <= max_bytes)
        .select("doc_id")
    )
    examples = (
        sample.rows.join(in_budget, "doc_id").select(text_bytes(), "label").toArrow()
    )
    # Deduplicate, because a repeated text would make all of its subwords look informative.
    unique_examples = sorted(
        set(zip(examples["text"].to_pylist(), examples["label"].to_pylist()))
    )
    targets = np.array([label for _, label in unique_examples], np.int64)
    model = train_subword_model([text for text, _ in unique_examples], targets, config)
    class_counts = np.array([sample.label_counts.get(label, 0) for label in (0, 1)])
    return model._replace(
        bias=model.bias
        + np.log((class_counts + 1) / (np.bincount(targets, minlength=2) + 1))
    )


def toxicity_probability(model: SubwordModel) -> Column:
    """Return the probability that the full ``text`` is toxic. Null or wordless texts are scored as the zero vector."""
    # The logits are linear in the embedding, so averaging per-bucket log-odds is equivalent to averaging embeddings.
    log_odds = np.zeros(1 << _HASH_BITS, np.float32)
    log_odds[model.buckets] = model.embeddings @ (
        model.weights[:, 1] - model.weights[:, 0]
    )
    return apply_text_udf(
        partial(_score_texts, log_odds, model.bias[1] - model.bias[0]), "double"
    )


def score_toxicity(
    documents: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for every input row.

    ``score`` is the :func:`toxicity_probability`, and ``predicted`` is 1 if it is at least ``threshold``. Rows are
    scored independently, so null and duplicate ids are preserved. Each text must fit in a task's memory.
    """
    scored = documents.select(doc_id(), toxicity_probability(model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


class SubwordBags(NamedTuple):
    """A sparse text-by-subword matrix of subword indices (``columns``) and mean-pooling weights (``shares``).

    Entries are stored in contiguous runs. ``sizes`` holds the length of each run and ``rows`` its text index.
    """

    rows: np.ndarray
    sizes: np.ndarray
    columns: np.ndarray
    shares: np.ndarray


def train_subword_model(
    texts: list[bytes], labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Jointly fit the softmax and the embeddings of all observed subwords by gradient descent on cross-entropy."""
    rng = np.random.default_rng(config.seed)
    # Stratify the batches: round-robin assignment in label order gives each the same class balance.
    order = np.argsort(labels + rng.random(len(texts)) / 2)
    num_batches = sum(map(len, texts)) // config.batch_bytes + 1
    batches = [
        order[offset::num_batches] for offset in range(min(num_batches, len(texts)))
    ]
    batches = [
        (build_subword_bags([texts[index] for index in batch]), labels[batch])
        for batch in batches
    ]
    buckets, scales = _rescale_features(batches)
    embeddings = np.zeros((config.dimensions, len(buckets)), np.float32)
    weights = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)).astype(
        np.float32
    )
    bias = np.log(np.bincount(labels, minlength=2) + 1.0)
    optimiser = Adam([embeddings, weights, bias], config.rate)
    for bags, batch_labels in islice(
        cycle(batches), config.steps if 0 < labels.sum() < len(labels) else 0
    ):
        grad_embeddings, grad_weights, grad_bias = loss_gradients(
            bags, batch_labels, embeddings, weights, bias
        )
        grad_embeddings += config.weight_decay * embeddings
        optimiser.step(
            grad_embeddings, grad_weights + config.weight_decay * weights, grad_bias
        )
    return SubwordModel(buckets, (embeddings * scales).T, weights, bias)


def loss_gradients(
    bags: list[SubwordBags],
    labels: np.ndarray,
    embeddings: np.ndarray,
    weights: np.ndarray,
    bias: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean cross-entropy gradients for ``embeddings`` (one column per subword), ``weights`` and ``bias``.

    With two classes only the logit difference matters, so a single scalar per subword is averaged.
    """
    weight_diff = weights[:, 1] - weights[:, 0]
    log_odds = weight_diff @ embeddings
    margins = np.full(len(labels), bias[1] - bias[0])
    for rows, sizes, columns, values in bags:
        np.add.at(
            margins,
            rows,
            np.add.reduceat(values * log_odds.take(columns), lengths_to_offsets(sizes)),
        )
    errors = ((_sigmoid(margins) - labels) / len(labels)).astype(log_odds.dtype)
    grad_log_odds = np.zeros_like(log_odds)
    for rows, sizes, columns, values in bags:
        np.add.at(grad_log_odds, columns, values * np.repeat(errors[rows], sizes))
    signs = np.array([-1, 1], log_odds.dtype)
    return (
        np.outer(weight_diff, grad_log_odds),
        np.outer(embeddings @ grad_log_odds, signs),
        errors.sum() * signs,
    )


def build_subword_bags(texts: list[bytes]) -> list[SubwordBags]:
    """Build one sparse bag-of-subwords matrix per block of texts, with hash buckets as columns."""
    blocks = []
    totals = np.zeros(len(texts), np.float32)
    for text_indices, parts in iter_part_blocks(texts):
        buckets, lengths = _hash_subwords(parts)
        part_prefixes = np.repeat(
            np.arange(len(parts), dtype=np.uint32) << np.uint32(_HASH_BITS), lengths
        )
        entries = np.sort((part_prefixes | buckets)[buckets > 0])
        run_starts = find_run_starts(entries)
        part_ids, columns = np.divmod(
            entries[run_starts].view(np.int32), 1 << _HASH_BITS
        )
        starts = find_run_starts(part_ids)
        counts = np.diff(run_starts, append=len(entries)).astype(np.float32)
        blocks.append(
            SubwordBags(
                text_indices[part_ids[starts]],
                np.diff(starts, append=len(counts)),
                columns,
                counts,
            )
        )
        np.add.at(totals, blocks[-1].rows, np.add.reduceat(counts, starts))
    for block in blocks:
        block.shares[:] /= np.repeat(totals[block.rows], block.sizes)
    return blocks


def _hash_subwords(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the subwords starting at each character, and the character count of each part.

    The bucket array has one row per n-gram length and one for whole words. Words have a boundary marker on each side.
    Bucket 0 means no subword.
    """
    normalized_parts = [
        part.translate(_WORD_BYTES).decode(errors="replace").lower() for part in parts
    ]
    text = "\0".join(["", *normalized_parts, "\0" * (_LONGEST - 1)])
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    count = len(code_points) - _LONGEST
    in_word = code_points != 0
    buckets = np.zeros((_LONGEST - _SHORTEST + 2, count), np.uint32)
    hashes = (code_points[:count] + np.uint32(1)) * _HASH_MULTIPLIER
    is_valid_ngram = np.ones(count, bool)
    for length in range(2, _LONGEST + 1):
        hashes += code_points[length - 1 :][:count]
        hashes *= _HASH_MULTIPLIER
        if length >= _SHORTEST:
            np.multiply(hashes, is_valid_ngram, out=buckets[length - _SHORTEST])
        is_valid_ngram &= in_word[length - 1 :][:count]
    # Hash a whole word from the sum of the squared hashes of its shortest n-grams.
    starts = np.flatnonzero(in_word[1:][:count] > in_word[:count])
    buckets[-1, starts] = (
        np.add.reduceat(buckets[0] * buckets[0], starts, dtype=np.uint32)
        * _HASH_MULTIPLIER
    )
    buckets >>= np.uint32(32 - _HASH_BITS)
    return buckets, get_lengths(normalized_parts) + 1


def _score_texts(log_odds: np.ndarray, bias: float, texts: list[bytes]) -> np.ndarray:
    sums = np.zeros(len(texts))
    counts = np.zeros(len(texts))
    for indices, parts in iter_part_blocks(texts):
        buckets, lengths = _hash_subwords(parts)
        starts = lengths_to_offsets(lengths)
        np.add.at(
            sums,
            indices,
            np.add.reduceat(sum(map(log_odds.take, buckets)), starts, dtype=np.float64),
        )
        np.add.at(
            counts,
            indices,
            np.add.reduceat(
                (buckets > 0).sum(axis=0, dtype=np.uint8), starts, dtype=np.int64
            ),
        )
    return _sigmoid(sums / np.maximum(counts, 1) + bias)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _rescale_features(
    batches: list[tuple[list[SubwordBags], np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed buckets and their feature scales, reindexing and rescaling the bags in place.

    A scale increases with the likelihood ratio for the subword's presence depending on the label, and is never zero.
    """
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    mean_squares = np.zeros(1 << _HASH_BITS, np.float32)
    for bags, labels in batches:
        for rows, sizes, columns, values in bags:
            np.add.at(
                counts.ravel(),
                np.repeat(labels[rows] << _HASH_BITS, sizes) | columns,
                np.int32(1),
            )
            np.add.at(mean_squares, columns, values**2 / (len(labels) * len(batches)))
    buckets = np.flatnonzero(counts.any(axis=0))
    counts = counts[:, buckets].astype(np.float64)
    expected = np.outer(counts.sum(axis=1) / max(counts.sum(), 1), counts.sum(axis=0))
    log_ratio = np.sum(
        counts
        * np.log(
            np.divide(counts, expected, out=np.ones_like(counts), where=counts > 0)
        ),
        axis=0,
    )
    strengths = (1 + log_ratio) ** _STRENGTH_POWER * _sigmoid(
        log_ratio - _EVEN_EVIDENCE
    )
    scales = (strengths / np.sqrt(strengths**2 @ mean_squares[buckets])).astype(
        np.float32
    )
    bucket_to_column = np.zeros(1 << _HASH_BITS, np.int32)
    bucket_to_column[buckets] = np.arange(len(buckets))
    for _, _, columns, values in (block for bags, _ in batches for block in bags):
        columns[:] = bucket_to_column[columns]
        values *= scales[columns]
    return buckets, scales
