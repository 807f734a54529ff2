"""Two-way model of site and day effects, for comparing sites that sample on different days.

Each site-day is modelled as the overall mean plus a site effect and a day effect, fitted by least squares with a
unit ridge penalty on every effect. Given the day effects, each site effect can be computed from that site's row
alone. This leaves a linear system with one unknown per date, solved by the conjugate gradient method with one pass
over the sites per iteration.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import PM25_FILTER
from airshed.functions.values import is_finite
from airshed.operators.series import site_days
from airshed.periods import Period
from airshed.plans.models.fitting import get_parent_indices, sum_over_batches
from airshed.scratch import materialize
from airshed.sources.tables import Tables

_RELATIVE_RESIDUAL_TOLERANCE = 1e-12


def compute_adjusted_means(concentrations: DataFrame) -> DataFrame:
    """Return each site's ``raw_mean`` and ``adjusted_mean`` (overall mean plus site effect) for one parameter."""
    daily_values = site_days(concentrations.filter(is_finite(F.col("value"))))
    per_site = daily_values.groupBy("site_id").agg(
        F.count("*").alias("n_days"),
        F.avg("value").alias("raw_mean"),
        F.expr("count(*) / (count(*) + 1) AS shrinkage"),
        F.collect_list(F.struct(F.unix_date("obs_date").alias("day"), "value")).alias(
            "series"
        ),
    )
    sites = materialize(per_site, "site-series")
    overall_mean, days, effects = _fit_day_effects(sites)

    @F.arrow_udf("double")
    def compute_day_adjustment(site_dates: pa.Array) -> pa.Array:
        return pa.array(_mean_day_effect(site_dates, days, effects))

    site_effect = F.col("shrinkage") * (
        F.col("raw_mean") - overall_mean
    ) - compute_day_adjustment("series.day")
    return sites.select(
        "site_id",
        "n_days",
        "raw_mean",
        (overall_mean + site_effect).alias("adjusted_mean"),
    )


def _fit_day_effects(sites: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the overall mean, the observed dates in ascending order, and their fitted effects."""
    per_date = (
        sites.selectExpr("raw_mean", "shrinkage", "inline(series)")
        .groupBy("day")
        .agg(
            F.count("*"),
            F.sum("value"),
            F.sum(F.expr("shrinkage * raw_mean")),
            F.sum("shrinkage"),
        )
    )
    days, n_sites, totals, shrunk_mean_sums, shrinkage_sums = (
        np.array(sorted(per_date.collect())).reshape(-1, 5).T
    )
    overall_mean = float(totals.sum() / max(n_sites.sum(), 1))
    # The right-hand side is each date's residual sum with all day effects set to 0.
    rhs = (totals - overall_mean * n_sites) - (
        shrunk_mean_sums - overall_mean * shrinkage_sums
    )
    site_dates = sites.select(F.col("series.day").alias("days"))

    def matvec(effects: np.ndarray) -> np.ndarray:
        site_coupling = sum_over_batches(
            site_dates,
            partial(_sum_mean_effects_by_date, days=days, effects=effects),
            len(days),
        )
        return (n_sites + 1) * effects - site_coupling

    return (
        overall_mean,
        days,
        _solve_conjugate_gradient(matvec, rhs, diagonal=n_sites + 1),
    )


def _mean_day_effect(
    site_dates: pa.ListArray, days: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Return each site's regularised mean day effect: the sum over its ``n`` dates, divided by ``n + 1``."""
    day_effects = effects[np.searchsorted(days, site_dates.flatten().to_numpy())]
    return np.bincount(get_parent_indices(site_dates), day_effects, len(site_dates)) / (
        site_dates.value_lengths().to_numpy() + 1
    )


def _sum_mean_effects_by_date(
    batch: pa.RecordBatch, days: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Sum ``_mean_day_effect`` over the sites observed on each date."""
    site_dates = batch["days"]
    mean_effects = _mean_day_effect(site_dates, days, effects)[
        get_parent_indices(site_dates)
    ]
    return np.bincount(
        np.searchsorted(days, site_dates.flatten().to_numpy()), mean_effects, len(days)
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs``, preconditioned by its approximate ``diagonal``."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > _RELATIVE_RESIDUAL_TOLERANCE**2 * initial_norm_sq:
        product = matvec(direction)
        step = norm_sq / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        norm_sq, previous_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / previous_norm_sq * direction
    return solution


def site_and_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust PM2.5 means so that sites sampling on different days are comparable."""
    return compute_adjusted_means(
        Tables(spark, data_dir).concentrations(Period.DAILY, PM25_FILTER)
    )
