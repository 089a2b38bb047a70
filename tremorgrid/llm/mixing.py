"""Resampling a corpus to target domain weights when domain membership is probabilistic.

A document with ``n`` tokens, posteriors ``p`` and sampling rate ``r`` contributes ``r * n * p`` expected tokens to the
domains. One rate per domain cannot control these totals, so every document has its own. Rates are fitted by
projected-gradient least squares: each step aggregates the expected totals across the cluster, moves each rate against
its gradient of the squared distance to the targets, and clips it to the allowed range. Only the aggregates are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    regexp_count,
    struct,
)

from tremorgrid.execution import stored
from tremorgrid.llm.blocks import lists_to_matrix
from tremorgrid.llm.corpus import document_key, text_or_empty
from tremorgrid.llm.domains import DomainModel, domain_posteriors
from tremorgrid.llm.sampling import uniform
from tremorgrid.reporting import log

TOLERANCE = 1e-3
# Stop fitting when no projected step reduces the squared distance by this fraction.
_MIN_IMPROVEMENT = 1e-6
# Each pass evaluates every combination of these damping factors and step sizes.
_DAMPINGS = 10.0 ** -np.arange(1, 8)
_LENGTHS = (1, 3, 9)
_STEPS_BETWEEN_STORES = 32


class Mixture(NamedTuple):
    """Fitted sampling rates and per-domain token totals: observed (``found``), target (``wanted``) and ``expected``.

    ``rates`` has one row per input row: ``doc``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies``, which is the
    rate after unbiased stochastic rounding. The ``copies`` column expression computes the same number from a document's
    ``doc_id`` and ``text`` alone.
    """

    rates: DataFrame
    copies: Column
    found: dict[str, float]
    wanted: dict[str, float]
    expected: dict[str, float]


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace, as a proxy for the token count."""
    return regexp_count(text_or_empty(), lit(r"\S+"))


def fit_mixture(
    documents: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    size: float = 1.0,
    max_rate: float = np.inf,
    tokens: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Fit nonnegative sampling rates that yield the domain ``weights`` at ``size`` times the corpus's token count.

    A domain without a weight keeps its current share, and weights for domains unknown to the model are ignored.
    Rates have no upper bound unless ``max_rate`` is given. If that bound or the overlap between domains makes the
    targets infeasible, the fit gets as close as it can and logs a warning. There is no iteration limit. ``tokens``
    gives a document's token count and defaults to :func:`word_count`.

    Null or empty text has no tokens and does not affect the fit, but still gets a rate. Duplicate rows each count, and
    rows with the same text get the same rate. Null ids pass through. Each text must fit in a task's memory.
    """
    if (
        size < 0
        or max_rate <= 0
        or any(not 0 <= weight < np.inf for weight in weights.values())
    ):
        raise ValueError(
            "The size and the weights must not be negative, and the largest rate must be positive."
        )
    token_count = greatest(
        (word_count() if tokens is None else tokens).cast("bigint"), lit(0)
    )
    scored = documents.select(
        document_key(),
        token_count.alias("n_tokens"),
        domain_posteriors(model).alias("posteriors"),
    )
    scored = stored(scored)
    num_domains = len(model.domains)

    gram = _sum_over_batches(scored, _weighted_gram_matrix, num_domains, num_domains)
    observed = gram.sum(axis=1)
    targets = size * compute_target_totals(
        observed, np.array([weights.get(name, np.nan) for name in model.domains], float)
    )
    state = _GradientDescentState(min(size, max_rate), max_rate, [])
    expected = _run_gradient_descent(scored, state, gram, targets)

    def stochastic_round(rate: Column, doc: Column) -> Column:
        return floor(rate + uniform(doc, lit(seed)))

    rates = scored.withColumn("rate", state.rate(col("posteriors")))
    return Mixture(
        rates.withColumn("copies", stochastic_round(col("rate"), col("doc"))),
        stochastic_round(state.rate(domain_posteriors(model)), document_key()),
        *(
            dict(zip(model.domains, totals.tolist()))
            for totals in (observed, targets, expected)
        ),
    )


def resample(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Emit each row unchanged ``copies`` times. Texts are reclassified to avoid a shuffle."""
    # Repeat a placeholder so that the array size does not depend on the text size.
    placeholders = explode(array_repeat(lit(0), mixture.copies.cast("int")))
    return documents.select(struct("*").alias("row"), placeholders).select("row.*")


def compute_target_totals(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Redistribute the observed token totals by weight. Domains with a NaN weight keep their observed total."""
    has_weight = ~np.isnan(weights)
    shares = weights / (weights[has_weight].sum() or 1)
    return np.where(has_weight, shares * found[has_weight].sum(), found)


class _GradientDescentState(NamedTuple):
    """The step history of a fit. A document's gradient is the dot product of its posteriors with one vector per step.

    Any task can therefore recompute its documents' rates from these vectors. The lineage never grows, and losing an
    executor costs only its part of the current step.
    """

    start: float
    max_rate: float
    steps: list[np.ndarray]

    def replay(
        self, posteriors: np.ndarray, rates: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the rates after applying all steps, starting from ``rates`` if given, or else the initial rate."""
        rates = np.full(len(posteriors), float(self.start)) if rates is None else rates
        for step in self.steps:
            rates = np.clip(rates - posteriors @ step, 0, self.max_rate)
        return rates

    def rate(self, posteriors: Column) -> Column:
        """Return :meth:`replay` as a column expression."""
        return arrow_udf(
            lambda batch: pa.array(self.replay(lists_to_matrix(batch))), "double"
        )(posteriors)

    def outcomes(
        self,
        candidate_steps: list[np.ndarray],
        tokens: np.ndarray,
        posteriors: np.ndarray,
        *rates,
    ) -> np.ndarray:
        """For each candidate step, return the Gram matrix of the unclipped documents followed by the expected totals."""
        current_rates = self.replay(posteriors, *rates)
        results = []
        for step in candidate_steps:
            unclipped = current_rates - posteriors @ step
            clipped = np.clip(unclipped, 0, self.max_rate)
            results += [
                _weighted_gram_matrix(tokens * (unclipped == clipped), posteriors),
                (clipped * tokens) @ posteriors,
            ]
        return np.vstack(results)


def _run_gradient_descent(
    scored: DataFrame,
    state: _GradientDescentState,
    gram: np.ndarray,
    wanted: np.ndarray,
) -> np.ndarray:
    """Append steps until the totals are within tolerance or the projected gradient vanishes, and return the totals.

    Distances are weighted by the inverse of the domain Gram matrix, and rates by their token counts. In that metric a
    plain unit step reduces the loss by at least the squared norm of the projected gradient. It achieves little more
    once most rates are clipped, so each pass also tries longer steps, preconditioned by the Gram matrix of the
    unclipped documents, and takes the one with the lowest loss.
    """

    def pseudo_inverse(matrix: np.ndarray) -> np.ndarray:
        return np.linalg.pinv(matrix, rcond=1e-13, hermitian=True)

    def compute_loss(totals: np.ndarray) -> float:
        return (totals - wanted) @ precision @ (totals - wanted)

    precision, unclipped_gram, expected = (
        pseudo_inverse(gram),
        gram,
        state.start * gram.sum(axis=1),
    )
    abs_tolerance = TOLERANCE * np.maximum(wanted, 0.01 * wanted.sum())
    stored_steps = 0
    while (np.abs(expected - wanted) > abs_tolerance).any():
        directions = [
            pseudo_inverse(unclipped_gram + damping * gram) @ (expected - wanted)
            for damping in _DAMPINGS
        ]
        candidate_steps = [
            precision @ (expected - wanted),
            *(
                step_size * direction
                for direction in directions
                for step_size in _LENGTHS
            ),
        ]
        if len(state.steps) == stored_steps + _STEPS_BETWEEN_STORES:
            scored = stored(scored.withColumn("rate", state.rate(col("posteriors"))))
            stored_steps = len(state.steps)
        statistic = partial(
            state._replace(steps=state.steps[stored_steps:]).outcomes, candidate_steps
        )
        results = _sum_over_batches(
            scored, statistic, len(candidate_steps), len(wanted) + 1, len(wanted)
        )
        best = np.argmin([compute_loss(result[-1]) for result in results])
        if compute_loss(results[best, -1]) >= (1 - _MIN_IMPROVEMENT) * compute_loss(
            expected
        ):
            log.warning(
                "The mixture expects %s tokens instead of %s.",
                expected.round(),
                wanted.round(),
            )
            break
        state.steps.append(candidate_steps[best])
        unclipped_gram, expected = results[best, :-1], results[best, -1]
    return expected


def _weighted_gram_matrix(tokens: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
    return (posteriors.T * tokens) @ posteriors


def _sum_over_batches(scored: DataFrame, statistic, *shape: int) -> np.ndarray:
    """Sum ``statistic(tokens, posteriors)`` over all batches. Stored rates, if any, are passed as a third argument."""
    partial_sums = scored.drop("doc").mapInArrow(
        partial(_sum_partition, statistic), "sums array<double>"
    )
    sums = (
        partial_sums.select(posexplode("sums"))
        .groupBy("pos")
        .sum("col")
        .toArrow()
        .sort_by("pos")
    )
    return sums[1].to_numpy().reshape(shape) if len(sums) else np.zeros(shape)


def _sum_partition(
    statistic, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = 0
    for tokens, posteriors, *rates in (batch.columns for batch in batches):
        total += statistic(
            tokens.to_numpy(),
            lists_to_matrix(posteriors),
            *(column.to_numpy() for column in rates),
        )
    if np.ndim(total):
        yield pa.record_batch({"sums": [total.ravel()]})
