"""Detect spatial outliers by comparing each site's daily values with those of nearby sites.

Filter samplers report too infrequently to detect bad values from their own history. However, smoke or smog raises
values across a whole region, whereas a weighing or unit error affects only one site.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import PM25_FILTER
from airshed.functions.sphere import has_valid_coordinates
from airshed.functions.values import TOLERANCE
from airshed.operators.joins import broadcast_if_small, join_skewed_lookup
from airshed.operators.readings import POSITION, SERIES
from airshed.periods import Period
from airshed.plans.spatial.nearby_sites import nearest_other_sites
from airshed.scratch import materialize
from airshed.sources.tables import Tables
from airshed.tasks import in_bounded_tasks

_SITE_DAY_KEY = [*SERIES, "obs_date"]
_SITE_QUARTER_KEY = [*SERIES, "quarter"]


def join_nearest_neighbors(days: DataFrame, k: int) -> DataFrame:
    """Join each site-day to the ``neighbor_value`` of each of its ``k`` nearest sites that reported on that date.

    Daily values are packed into one map per site and quarter for the shuffle. Each site-quarter fans out to its own
    k neighbours and then looks up their values. Joining in the opposite direction would cause skew, because a few
    sites can be the nearest neighbours of many others.
    """
    neighbors = nearest_other_sites(days, k).select(*SERIES, "neighbor_id")
    site_quarters = days.groupBy(
        *SERIES, F.trunc("obs_date", "quarter").alias("quarter")
    ).agg(
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("obs_date", "value")))
        ).alias("by_date")
    )
    materialized_quarters = materialize(site_quarters, "site-quarters")
    neighbor_lookup = materialized_quarters.withColumnsRenamed(
        {"site_id": "neighbor_id", "by_date": "theirs"}
    )
    neighbor_pairs = join_skewed_lookup(
        materialized_quarters.select(_SITE_QUARTER_KEY), neighbors, SERIES
    )
    neighbor_values = join_skewed_lookup(
        neighbor_pairs, neighbor_lookup, ["neighbor_id", "parameter_code", "quarter"]
    )
    return (
        site_quarters.join(
            broadcast_if_small(materialize(neighbor_values, "neighbor-quarters")),
            _SITE_QUARTER_KEY,
        )
        .select("*", F.explode("theirs").alias("obs_date", "neighbor_value"))
        .filter("map_contains_key(by_date, obs_date)")
        .selectExpr(
            "neighbor_id",
            *_SITE_DAY_KEY,
            "quarter",
            "by_date[obs_date] AS value",
            "neighbor_value"
        )
    )


@in_bounded_tasks
def unlike_neighbors(
    concentrations: DataFrame, k: int = 5, min_neighbors: int = 2, factor: float = 5.0
) -> DataFrame:
    """Return site-days that differ from the median of their ``k`` nearest sites by more than a factor of ``factor``.

    The median must be positive, and at least ``min_neighbors`` of those sites must have reported on that date.
    """
    return (
        join_nearest_neighbors(
            materialize(_daily_means_with_position(concentrations), "site-days"), k
        )
        .groupBy(*_SITE_DAY_KEY, "quarter", "value")
        .agg(
            F.count("*").alias("n_neighbors"),
            F.median("neighbor_value").alias("neighbor_median"),
        )
        .drop("quarter")
        .filter(
            (F.col("n_neighbors") >= min_neighbors)
            & (F.col("neighbor_median") > TOLERANCE)
        )
        .withColumn("ratio", F.try_divide("value", "neighbor_median"))
        .filter(~F.col("ratio").between(1 / factor - TOLERANCE, factor + TOLERANCE))
    )


def _daily_means_with_position(concentrations: DataFrame) -> DataFrame:
    """Return the mean ``value`` of each site-day with its maximum valid position, if any."""
    sums = concentrations.groupBy(*_SITE_DAY_KEY, *POSITION).agg(
        F.sum("value").alias("total"), F.count("*").alias("n_rows")
    )
    position = F.max(F.when(has_valid_coordinates(), F.struct(*POSITION))).alias(
        "position"
    )
    daily_means = sums.groupBy(_SITE_DAY_KEY).agg(
        F.expr("sum(total) / sum(n_rows) AS value"), position
    )
    return daily_means.select(*_SITE_DAY_KEY, "value", "position.*")


def neighbor_consistency_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily PM2.5 values that are outliers relative to the nearest sites on the same date."""
    return unlike_neighbors(
        Tables(spark, data_dir).concentrations(Period.DAILY, PM25_FILTER)
    )
