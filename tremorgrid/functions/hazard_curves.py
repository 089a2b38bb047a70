"""Hazard curves for a grid of point sources, computed within a task for one latitude at a time.

At a fixed latitude, the distance to a source depends only on the source's row and the longitude offset. The annual
exceedance rates for all intensities and sites at that latitude are therefore the product of two matrices: exceedance
probabilities by row and offset, and source rates by row and offset from each site.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tremorgrid.functions.sphere import EARTH_RADIUS_KM

# Spacing of the computed intensity levels, and the number of cubic interpolation points per step.
_LEVEL_STEP, _POINTS_PER_STEP = 0.25, 17
# Number of entries per intensity step in the exceedance probability lookup table.
_TICKS_PER_STEP = 512
# Smaller probabilities would produce denormal floats, which are very slow.
_MIN_PROBABILITY = 1e-24


class GroundMotionModel(NamedTuple):
    """Models intensity as ``base + per_magnitude * M - attenuation * log10(hypocentral km)``, plus normal scatter.

    Magnitudes follow a continuous, doubly truncated Gutenberg-Richter distribution with slope ``b_value``.
    """

    base: float
    per_magnitude: float
    attenuation: float
    depth_km: float
    scatter: float = 0.5
    least_magnitude: float = 4.0
    greatest_magnitude: float = 8.0
    b_value: float = 1.0

    def strengths(self) -> tuple[float, float]:
        """Return the mean intensities at 1 km from the hypocentre for the minimum and maximum magnitudes."""
        return tuple(
            self.base + self.per_magnitude * mag
            for mag in (self.least_magnitude, self.greatest_magnitude)
        )

    def loss(self, km: np.ndarray | float) -> np.ndarray:
        """Return the intensity attenuation at an epicentral distance of ``km``."""
        return self.attenuation / 2 * np.log10(km**2 + self.depth_km**2)

    def chance_above(self, intensity: np.ndarray) -> np.ndarray:
        """Return the exceedance probability at 1 km, from a truncated exponential convolved with the normal scatter."""
        (min_intensity, max_intensity), decay = (
            self.strengths(),
            self.b_value * math.log(10) / self.per_magnitude,
        )
        z_low = (intensity - min_intensity) / self.scatter
        z_high = (intensity - max_intensity) / self.scatter
        shift = decay * self.scatter
        truncated_mass = math.exp(-decay * (max_intensity - min_intensity))
        interior_term = np.exp(shift**2 / 2 - shift * z_low) * (
            _normal_survival(z_high - shift) - _normal_survival(z_low - shift)
        )
        return (
            _normal_survival(z_low)
            - truncated_mass * _normal_survival(z_high)
            + interior_term
        ) / (1 - truncated_mass)


class SourceGrid(NamedTuple):
    """Grid of annual ``rates``, with one row per entry in ``latitudes`` and columns ``spacing`` degrees apart."""

    rates: np.ndarray
    latitudes: np.ndarray
    spacing: float


class HazardCurves:
    """Hazard curves at any latitude, for sites every half column from the source grid's west edge to its east edge."""

    def __init__(
        self,
        sources: SourceGrid,
        model: GroundMotionModel,
        return_periods: Sequence[float],
    ) -> None:
        self._sources = sources
        self._law = model
        self._periods = return_periods
        num_columns = sources.rates.shape[1]
        padded = np.pad(
            sources.rates.astype(np.float32), ((0, 0), (num_columns, num_columns))
        )
        sites = num_columns + np.arange(num_columns + 1)
        offsets = np.arange(num_columns)[:, None]
        # Sum the rates at equal distances east and west, for sites on cell edges and at cell centres.
        self._edges = padded[:, sites + offsets] + padded[:, sites - offsets - 1]
        self._middles = padded[:, sites[:-1] + offsets] + padded[
            :, sites[:-1] - offsets
        ] * (offsets > 0)
        self._edges, self._middles = (
            rates.reshape(-1, rates.shape[2]) for rates in (self._edges, self._middles)
        )

        # Results are bounded by two extremes: all sources directly below the site, and all at the maximum distance.
        max_km = (
            math.radians(math.hypot(*sources.rates.shape) * sources.spacing)
            * EARTH_RADIUS_KM
        )
        min_intensity, max_intensity = model.strengths()
        source_levels = np.arange(
            min_intensity - 10 * model.scatter,
            max_intensity + 10 * model.scatter,
            _LEVEL_STEP,
        )
        total_rates = sources.rates.sum() * model.chance_above(source_levels)
        low, high = (
            source_levels[np.argmax(total_rates < 1 / period)]
            for period in (min(return_periods), max(return_periods))
        )
        margin = 3 * _LEVEL_STEP
        self._levels = np.arange(
            low - model.loss(max_km) - margin,
            high - model.loss(0) + margin,
            _LEVEL_STEP,
        )
        ticks = np.arange(self._ticks(max_km) + 1)[
            :, None
        ] + _TICKS_PER_STEP * np.arange(len(self._levels))
        lookup_levels = (
            self._levels[0]
            + model.loss(0)
            + np.arange(ticks.max() + 1) * _LEVEL_STEP / _TICKS_PER_STEP
        )
        self._chances = np.maximum(
            model.chance_above(lookup_levels), _MIN_PROBABILITY
        ).astype(np.float32)[ticks]

    def intensities(self, latitude: float) -> np.ndarray:
        """Return the intensity per site and return period, or NaN if the period has at most one expected earthquake."""
        curves = np.empty(
            (self._edges.shape[1] + self._middles.shape[1], len(self._levels))
        )
        curves[0::2] = (
            self._edges.T @ self._chances[self._ticks(self._distances(latitude, 0.5))]
        )
        curves[1::2] = (
            self._middles.T @ self._chances[self._ticks(self._distances(latitude, 0))]
        )
        return_levels = np.column_stack(
            [self._crossing(np.log(curves * period)) for period in self._periods]
        )
        return np.where(
            self._sources.rates.sum() * np.array(self._periods) > 1,
            return_levels,
            np.nan,
        )

    def _distances(self, latitude: float, column_offset: float) -> np.ndarray:
        site_lat = math.radians(latitude)
        source_lats = np.radians(self._sources.latitudes)[:, None]
        delta_lon = np.radians(
            (np.arange(self._sources.rates.shape[1]) + column_offset)
            * self._sources.spacing
        )
        haversine = (
            np.sin((source_lats - site_lat) / 2) ** 2
            + math.cos(site_lat) * np.cos(source_lats) * np.sin(delta_lon / 2) ** 2
        )
        return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine)).ravel()

    def _ticks(self, km: np.ndarray | float) -> np.ndarray:
        return np.rint(
            (self._law.loss(km) - self._law.loss(0)) * _TICKS_PER_STEP / _LEVEL_STEP
        ).astype(np.intp)

    def _crossing(self, curves: np.ndarray) -> np.ndarray:
        """Interpolate the intensity level at which each decreasing curve crosses zero."""
        rows = np.arange(len(curves))[:, None]
        fractions = np.linspace(0, 1, _POINTS_PER_STEP)
        step = np.clip(
            (curves >= 0).sum(axis=1, keepdims=True) - 1, 1, len(self._levels) - 3
        )
        stencil = np.arange(-1, 3)
        interpolated = (
            curves[rows, step + stencil]
            @ (np.vander(fractions, 4) @ np.linalg.inv(np.vander(stencil, 4))).T
        )
        point = np.clip(
            (interpolated >= 0).sum(axis=1, keepdims=True) - 1, 0, _POINTS_PER_STEP - 2
        )
        offset = interpolated[rows, point] / np.maximum(
            interpolated[rows, point] - interpolated[rows, point + 1], 1e-12
        )
        return (
            self._levels[step] + _LEVEL_STEP * fractions[1] * (point + offset)
        ).ravel()


def _normal_survival(z: np.ndarray) -> np.ndarray:
    return np.vectorize(math.erfc)(z / math.sqrt(2)) / 2
