"""Sigma clipping: iteratively remove outliers relative to each group's mean until none remain."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.values import TOLERANCE
from airshed.operators.joins import join_skewed_lookup
from airshed.operators.large_groups import apply_by_group_size
from airshed.scratch import materialize

_RESULT_FIELDS = {
    "n_readings": "bigint",
    "n_kept": "bigint",
    "baseline": "double",
    "n_rounds": "int",
}


def sigma_clipped_means(
    df: DataFrame, keys: Sequence[str], n_sigma: float = 3.0
) -> DataFrame:
    """Compute the mean of ``value`` grouped by ``keys``, clipping at ``n_sigma`` population standard deviations.

    ``baseline`` is the mean of the ``n_kept`` values remaining out of ``n_readings``, and ``n_rounds`` counts the
    iterations that removed outliers. Removed values are never reconsidered, and there is no iteration limit.
    """
    return apply_by_group_size(
        df.select(*keys, "value"),
        keys,
        in_one_task=lambda small_groups: _clip_arrays(small_groups, keys, n_sigma),
        across_tasks=lambda large_groups: _clip_by_aggregation(
            large_groups, keys, n_sigma
        ),
    )


def _sigma_clip(values: np.ndarray, n_sigma: float) -> tuple[int, int, float, int]:
    inliers, n_rounds = values, 0
    with np.errstate(invalid="ignore", over="ignore"):
        while (
            is_outlier := np.abs(inliers - inliers.mean())
            > n_sigma * inliers.std() + TOLERANCE
        ).any():
            inliers, n_rounds = inliers[~is_outlier], n_rounds + 1
        return len(values), len(inliers), inliers.mean(), n_rounds


def _clip_arrays(df: DataFrame, keys: Sequence[str], n_sigma: float) -> DataFrame:
    @F.pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items())
    )
    def clip(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(values, n_sigma) for values in groups],
            columns=list(_RESULT_FIELDS),
        )

    groups = df.groupBy(*keys).agg(F.collect_list("value").alias("values"))
    return groups.select(*keys, clip("values").alias("clipped")).select(
        *keys, "clipped.*"
    )


def _clip_by_aggregation(
    df: DataFrame, keys: Sequence[str], n_sigma: float
) -> DataFrame:
    """Sigma-clip by repeated aggregation. A group's inliers always form a range, so each iteration only narrows it."""
    aggregates = (
        F.count("*").alias("n_kept"),
        F.avg("value").alias("baseline"),
        (n_sigma * F.stddev_pop("value") + TOLERANCE).alias("reach"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    initial_stats = df.groupBy(*keys).agg(
        F.count("*").alias("n_readings"), F.lit(0).alias("n_rounds"), *aggregates
    )
    stats = materialize(initial_stats, "clipping")
    has_outliers = F.expr("greatest(baseline - least, greatest - baseline) > reach")
    converged = stats.where(~has_outliers)
    while not stats.where(has_outliers).isEmpty():
        updated_stats = (
            join_skewed_lookup(df, stats.where(has_outliers), keys)
            .where(
                "value BETWEEN least AND greatest AND abs(value - baseline) <= reach"
            )
            .groupBy(*keys, "n_readings", (F.col("n_rounds") + 1).alias("n_rounds"))
            .agg(*aggregates)
        )
        stats = materialize(updated_stats, "clipping")
        converged = converged.unionByName(stats.where(~has_outliers))
    return converged.select(*keys, *_RESULT_FIELDS)
