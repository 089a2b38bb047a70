"""Gamma functions and root finding for maximum-likelihood fits."""

from __future__ import annotations

# Stirling's series reaches double precision from about 16, so arguments are first shifted up using the recurrence.
_SHIFT = 16
_BISECTION_STEPS = 56


def log_gamma_sql(x: str) -> str:
    """Return SQL for the natural logarithm of the gamma function, for positive ``x``."""
    return f"""(aggregate(sequence(0, {_SHIFT - 1}), 0D, (total, step) -> total - ln({x} + step))
        + transform(array(double({x}) + {_SHIFT}), z -> (z - 0.5D) * ln(z) - z + ln(2 * pi()) / 2
            + 1 / (12 * z) - 1 / (360 * pow(z, 3)) + 1 / (1260 * pow(z, 5)) - 1 / (1680 * pow(z, 7)))[0])"""


def log_minus_digamma_sql(x: str) -> str:
    """Return SQL for ``ln(x) - digamma(x)`` for positive ``x``, avoiding catastrophic cancellation at large ``x``."""
    return f"""(aggregate(sequence(0, {_SHIFT - 1}), 0D, (total, step) -> total + 1 / ({x} + step))
        - log1p({_SHIFT} / ({x}))
        + transform(array(double({x}) + {_SHIFT}), z -> 1 / (2 * z)
            + 1 / (12 * pow(z, 2)) - 1 / (120 * pow(z, 4)) + 1 / (252 * pow(z, 6)) - 1 / (240 * pow(z, 8)))[0])"""


def positive_root_sql(variable: str, residual: str, low: str, high: str) -> str:
    """Return SQL that solves for ``variable`` by geometric bisection between two positive bounds.

    ``residual`` must change from positive to negative at the root.
    """
    return f"""aggregate(
        sequence(1, {_BISECTION_STEPS}),
        array(double({low}), double({high})),
        (limits, halving) -> transform(array(sqrt(limits[0] * limits[1])), {variable} ->
            if({residual} > 0, array({variable}, limits[1]), array(limits[0], {variable})))[0],
        limits -> sqrt(limits[0] * limits[1]))"""
