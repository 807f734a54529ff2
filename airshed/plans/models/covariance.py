"""Product-sum space-time covariance model (De Iaco, Myers and Posa, 2001) and ordinary kriging weights."""

import itertools
from dataclasses import dataclass
from typing import Self

import numpy as np

from airshed.plans.models.fitting import solve_nonnegative

_RANGES_KM = (12.5, 25, 50, 100, 200, 400, 800, 1600)
_RANGES_DAYS = (0.5, 1, 2, 4, 8, 16)
# A minimum nugget keeps the kriging system non-singular when the model cannot distinguish two readings.
_MIN_NOISE = 1e-6


@dataclass(frozen=True)
class Covariance:
    """Six-component covariance model with exponential decay in distance and time lag.

    The ``sills`` are, in order: spatial, temporal, space-time product, persistent site offset, site-specific
    temporal variation, and nugget (measurement noise).
    """

    range_km: float
    range_days: float
    sills: tuple[float, ...]

    def __call__(
        self, km: np.ndarray, days: np.ndarray, same_site: np.ndarray | bool
    ) -> np.ndarray:
        components = _covariance_components(
            km / self.range_km, days / self.range_days, same_site
        )
        return sum(
            sill * component
            for sill, component in zip(self.sills, components, strict=True)
        )

    @classmethod
    def fit(
        cls,
        km: np.ndarray,
        days: np.ndarray,
        same_site: np.ndarray,
        semivariance: np.ndarray,
        n_pairs: np.ndarray,
    ) -> Self:
        """Fit a binned variogram by weighted least squares, with a grid search over the ranges."""
        ranges = list(itertools.product(_RANGES_KM, _RANGES_DAYS))
        design = 1 - np.array(
            [
                _covariance_components(km / range_km, days / range_days, same_site)
                for range_km, range_days in ranges
            ],
            dtype=float,
        )
        weighted = design * np.sqrt(n_pairs)
        sills = solve_nonnegative(
            weighted @ design.transpose(0, 2, 1), weighted @ semivariance, sweeps=1000
        )
        residuals = np.einsum("rp,rpb->rb", sills, design) - semivariance
        best_idx = np.argmin(residuals**2 @ np.sqrt(n_pairs))
        *partial_sills, nugget = sills[best_idx].tolist()
        return cls(*ranges[best_idx], (*partial_sills, max(nugget, _MIN_NOISE)))


def compute_kriging_weights(
    pairwise_cov: np.ndarray,
    target_cov: np.ndarray,
    is_observed: np.ndarray,
    sill: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ordinary kriging weights and variances for a batch of targets. Each needs at least one observation."""
    system = np.where(
        is_observed[:, :, None] & is_observed[:, None, :],
        pairwise_cov,
        np.eye(is_observed.shape[1]),
    )
    solution = np.linalg.solve(
        system, np.stack([np.where(is_observed, target_cov, 0), is_observed], axis=2)
    )
    simple_weights = solution[..., 0]
    mean_weights = solution[..., 1]
    # Weight that simple kriging would give to a known mean goes to the local mean instead.
    lagrange_multiplier = (1 - simple_weights.sum(axis=1)) / mean_weights.sum(axis=1)
    weights = simple_weights + lagrange_multiplier[:, None] * mean_weights
    variance = sill - np.nansum(weights * target_cov, axis=1) + lagrange_multiplier
    return weights, np.maximum(variance, 0)


def _covariance_components(
    distance: np.ndarray, lag: np.ndarray, same_site: np.ndarray | bool
) -> list[np.ndarray]:
    spatial = np.exp(-distance)
    temporal = np.exp(-lag)
    return [
        spatial,
        temporal,
        spatial * temporal,
        same_site,
        same_site * temporal,
        same_site * (lag == 0),
    ]
