"""Compound frequency-severity distributions, computed by FFT rather than by sampling."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from tremorgrid.execution import pickle_by_value

# Maximum relative error that lattice discretization may add to a quantile or to the aggregate variance.
_ERROR_TOLERANCE = 1e-3
# A sum of positive terms has a sub-Gaussian lower tail, so the mass this far below the mean is negligible.
_STDDEVS_BELOW_MEAN = 10
# Exponential tilting: mass beyond the lattice wraps around to its start, damped by exp(-_DAMPING).
_DAMPING = 10
_SEVERITY_NODES = 4000


def compound_tail_risk(
    levels: Sequence[float],
    count_mean: str,
    count_variance: str,
    severity_dist: str,
    severity_mean: str,
    severity_variance: str,
    factors: str,
    factor_probs: str,
) -> Column:
    """Return an array of aggregate quantiles (VaR) at the ascending ``levels``, followed by the TVaR at the last level.

    The count is Poisson, or negative binomial if its variance exceeds its mean. Severities are gamma if
    ``severity_dist`` is 'gamma' and lognormal otherwise. Each is multiplied by one of the ``factors``, whose mean is 1.
    """

    def compute_batch(*params: pd.Series) -> pd.Series:
        return pd.Series(
            [_compute_tail_risk(np.array(levels), *row) for row in zip(*params)],
            dtype=object,
        )

    tail_risk_udf = pandas_udf(pickle_by_value(compute_batch), "array<double>")
    return tail_risk_udf(
        count_mean,
        count_variance,
        severity_dist,
        severity_mean,
        severity_variance,
        factors,
        factor_probs,
    )


def _compute_tail_risk(
    levels: np.ndarray,
    count_mean: float,
    count_variance: float,
    severity_dist: str,
    severity_mean: float,
    severity_variance: float,
    factors: np.ndarray,
    factor_probs: np.ndarray,
) -> np.ndarray:
    """Compute the quantiles and TVaR for one row. Values are in units of the mean severity until the final rescale."""
    if count_mean == 0:
        return np.zeros(len(levels) + 1)
    severities, probs = _discretize_unit_severity(
        severity_dist, severity_variance / severity_mean**2
    )
    severities = np.outer(severities, factors).ravel()
    probs = np.outer(probs, factor_probs).ravel()
    severities /= severities @ probs
    stddev = np.sqrt(count_mean * ((severities - 1) ** 2 @ probs) + count_variance)

    # Place the lattice around the mean. By Cantelli's inequality it covers every level for any distribution.
    step = min(
        _ERROR_TOLERANCE * max(stddev, 1),
        2 * stddev * np.sqrt(_ERROR_TOLERANCE / count_mean),
    )
    offset = int(max(count_mean - _STDDEVS_BELOW_MEAN * stddev, 0) / step)
    num_points = (
        1
        << int(
            (count_mean + stddev / np.sqrt(1 - levels[-1])) / step - offset
        ).bit_length()
    )
    damping = np.exp(-_DAMPING * np.arange(num_points) / num_points)

    severity_fft = np.fft.rfft(
        _project_onto_lattice(severities / step, probs, num_points) * damping
    )
    overdispersion = count_variance / count_mean - 1
    log_aggregate_fft = (
        -count_mean / overdispersion * np.log(1 + overdispersion * (1 - severity_fft))
        if overdispersion > 1e-6
        else count_mean * (severity_fft - 1)
    )
    shift = (
        _DAMPING * offset / num_points
        + 2j
        * np.pi
        * (np.arange(len(severity_fft)) * (offset % num_points) % num_points)
        / num_points
    )
    cdf = np.cumsum(np.fft.irfft(np.exp(log_aggregate_fft + shift)) / damping)

    indices = np.searchsorted(np.maximum.accumulate(cdf), levels)
    quantiles = step * (offset + indices)
    # Using the exact mean also accounts for the mass beyond the lattice.
    excess = max(count_mean - step * (offset + np.sum(1 - cdf[: indices[-1]])), 0)
    return severity_mean * np.append(
        quantiles, quantiles[-1] + excess / (1 - levels[-1])
    )


def _discretize_unit_severity(
    severity_dist: str, variance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Discretize a unit-mean severity distribution into log-spaced values and their probabilities."""
    if variance < 1e-12:
        return np.ones(1), np.ones(1)
    log_variance = np.log1p(variance)
    log_values = np.linspace(-12, 8, _SEVERITY_NODES) * np.sqrt(log_variance)
    if severity_dist == "gamma":
        log_values = np.where(log_values < 0, log_values * max(variance, 1), log_values)
        log_density = (log_values - np.exp(log_values)) / variance
    else:
        log_density = -((log_values + log_variance / 2) ** 2) / (2 * log_variance)
    probs = np.exp(log_density - log_density.max()) * np.gradient(log_values)
    return np.exp(log_values), probs / probs.sum()


def _project_onto_lattice(
    positions: np.ndarray, probs: np.ndarray, num_points: int
) -> np.ndarray:
    """Split each severity's probability between the two adjacent lattice points, preserving the mean.

    A severity larger than the lattice span puts any sum out of range, so its probability is dropped.
    """
    fraction, lower = np.modf(np.minimum(positions, num_points))
    neighbours = np.concatenate([lower, lower + 1]).astype(int)
    return np.bincount(
        neighbours,
        np.concatenate([probs * (1 - fraction), probs * fraction]),
        num_points,
    )[:num_points]
