"""Unpenalised logistic regression with detection of separation and collinearity."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

# Relative tolerances for the step size at convergence, a likelihood decrease caused by rounding, and treating an
# eigenvalue or margin as zero.
_CONVERGED, _ROUNDING, _NONE = 1e-7, 1e-9, 1e-12


class _LikelihoodEvaluation(NamedTuple):
    """The log-likelihood and its derivatives at given coefficients, and the last step's effect on the log-odds."""

    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray
    # Minimum cosine between the step and a row's features, signed by its label. If non-negative, no row's fit worsened.
    worst_margin: float
    largest_move: float


def fit_logistic(
    df: DataFrame, label: str, features: Sequence[str]
) -> list[float] | None:
    """Return the maximum-likelihood coefficients of the double columns ``features`` for a boolean ``label``.

    Each Newton step runs one aggregation over ``df`` and is halved while it lowers the likelihood. There is no
    iteration limit. Returns ``None`` only if there is no unique finite optimum, where MLlib would report huge or
    arbitrary coefficients: the information matrix is singular, or a step reveals complete or quasi-complete separation.
    """
    coefficients = np.zeros(len(features))
    current = _evaluate_likelihood(df, label, features, coefficients, coefficients)
    while True:
        scale = np.sqrt(np.diag(current.information))
        if (
            not scale.all()
            or np.linalg.eigvalsh(
                curvature := current.information / np.outer(scale, scale)
            )[0]
            < _NONE
        ):
            return None
        step = np.linalg.solve(curvature, current.gradient / scale) / scale
        threshold = current.log_likelihood * (1 + _ROUNDING)
        while (
            trial := _evaluate_likelihood(
                df, label, features, coefficients + step, step
            )
        ).log_likelihood < threshold:
            step /= 2
        coefficients, current = coefficients + step, trial
        if current.largest_move <= _CONVERGED:
            return coefficients.tolist()
        if current.worst_margin >= -_NONE:
            return None


def _evaluate_likelihood(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    coefficients: np.ndarray,
    step: np.ndarray,
) -> _LikelihoodEvaluation:
    def margin_sql(weights: np.ndarray) -> str:
        return (
            "side * ("
            + " + ".join(
                f"{value!r}D * {name}"
                for value, name in zip(weights.tolist(), features)
            )
            + ")"
        )

    # This form keeps the tiny residual of a near-certain prediction from rounding to 0.
    scored = df.selectExpr(
        *features,
        f"if({label}, 1, -1) AS side",
        f"{margin_sql(coefficients)} AS margin",
        f"{margin_sql(step)} AS move",
        "1 / (1 + exp(margin)) AS miss",
        "miss / (1 + exp(-margin)) AS weight",
    )
    upper = np.triu_indices(len(features))
    agg_exprs = [
        "sum(least(margin, 0) - log1p(exp(-abs(margin))))",
        f"min(try_divide(move, sqrt({' + '.join(f'{name} * {name}' for name in features)})))",
        "max(abs(move) / (1 + abs(margin)))",
        *[f"sum(side * miss * {name})" for name in features],
        *[f"sum(weight * {features[i]} * {features[j]})" for i, j in zip(*upper)],
    ]
    log_likelihood, min_change, max_change, *sums = (
        value or 0.0 for value in scored.selectExpr(*agg_exprs).first()
    )
    information = np.zeros((len(features), len(features)))
    information[upper] = information[upper[::-1]] = sums[len(features) :]
    worst_margin = min_change / (np.linalg.norm(step) or 1)
    return _LikelihoodEvaluation(
        log_likelihood,
        np.array(sums[: len(features)]),
        information,
        worst_margin,
        max_change,
    )
