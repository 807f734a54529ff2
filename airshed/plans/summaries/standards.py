"""Metrics used in US air quality standards and public reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import OZONE, PM10, PM25_FILTER
from airshed.functions.units import Unit
from airshed.functions.values import TOLERANCE, is_finite
from airshed.operators.series import site_days, three_year_mean
from airshed.periods import Period
from airshed.plans.summaries.hourly import daily_max_running_mean
from airshed.sources.tables import Tables
from airshed.tasks import in_bounded_tasks

# Air Quality Index (AQI) categories and their inclusive upper bounds.
CATEGORIES = {
    "good": 50,
    "moderate": 100,
    "unhealthy for sensitive groups": 150,
    "unhealthy": 200,
    "very unhealthy": 300,
    "hazardous": 500,
}
# Each pollutant's truncation step and upper concentration breakpoint per category, as of 2024.
# Ozone is the daily maximum 8-hour mean in ppb, and particulate matter is the daily mean in ug/m3.
BREAKPOINTS = {
    OZONE: (1, (54, 70, 85, 105, 200, 604)),
    PM10: (1, (54, 154, 254, 354, 424, 604)),
    PM25_FILTER: (0.1, (9.0, 35.4, 55.4, 125.4, 225.4, 325.4)),
}


def compute_design_values(daily_maxima: DataFrame, season_days: int = 214) -> DataFrame:
    """Compute each site's annual fourth-highest ``max_mean`` and its three-year mean, the ``design_value``.

    Missing days bias these values low, so ``is_valid`` requires at least 75% data completeness in each year and 90%
    across all three. Completeness is the count of daily maxima over the ozone season length (default: April to October).
    """
    maxima_desc = F.sort_array(F.collect_list("max_mean"), asc=False)
    return (
        daily_maxima.groupBy("site_id", F.year("obs_date").alias("year"))
        .agg(
            F.count("*").alias("n_days"), F.get(maxima_desc, 3).alias("fourth_highest")
        )
        .withColumn("design_value", three_year_mean("fourth_highest"))
        .withColumn(
            "capture",
            F.when(
                F.col("n_days") >= 0.75 * season_days, F.col("n_days") / season_days
            ),
        )
        .withColumn(
            "is_valid",
            F.coalesce(three_year_mean("capture") >= 0.9 - TOLERANCE, F.lit(False)),
        )
        .drop("capture")
    )


@in_bounded_tasks
def air_quality_index(days: DataFrame) -> DataFrame:
    """Compute each site's daily AQI as the maximum over its ``n_parameters``, with the dominant ``parameter_code``."""
    code = F.col("parameter_code")
    value = F.col("value")
    aqi = F.coalesce(
        *(
            F.when(code == pollutant, _index(value, *scale))
            for pollutant, scale in BREAKPOINTS.items()
        )
    )
    *bounded, (worst, _) = CATEGORIES.items()
    category = F.coalesce(
        *(F.when(F.col("aqi") <= max_aqi, name) for name, max_aqi in bounded),
        F.lit(worst)
    )
    return (
        days.filter(code.isin(*BREAKPOINTS) & is_finite(value))
        .groupBy("site_id", "obs_date")
        .agg(
            F.max(F.struct(aqi.alias("aqi"), code)).alias("worst"),
            F.count("*").alias("n_parameters"),
        )
        .select("site_id", "obs_date", "worst.*", "n_parameters")
        .withColumn("category", category)
    )


def _index(concentration: Column, step: float, upper_bounds: Sequence[float]) -> Column:
    """Interpolate the AQI linearly within each category. Each starts one step above the previous; the last is unbounded."""
    steps = F.floor(F.greatest(concentration, F.lit(0)) / step + TOLERANCE)
    aqi, min_step, min_aqi = F.lit(None), 0, 0
    for upper_bound, max_aqi in zip(upper_bounds, CATEGORIES.values(), strict=True):
        max_step = round(upper_bound / step)
        interpolated = (steps - min_step) * (max_aqi - min_aqi) / (
            max_step - min_step
        ) + min_aqi
        aqi = F.when(steps >= min_step, interpolated).otherwise(aqi)
        min_step, min_aqi = max_step + 1, max_aqi + 1
    return F.floor(aqi + 0.5)


def _compute_daily_ozone_maxima(tables: Tables) -> DataFrame:
    return daily_max_running_mean(
        tables.concentrations(Period.HOURLY, OZONE, unit=Unit.PPB)
    )


def ozone_design_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's fourth-highest daily 8-hour ozone maximum in ppb, its three-year mean and a validity flag."""
    return compute_design_values(_compute_daily_ozone_maxima(Tables(spark, data_dir)))


def daily_air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily Air Quality Index from ozone, PM2.5 and PM10."""
    tables = Tables(spark, data_dir)
    particulates = site_days(tables.concentrations(Period.DAILY, PM10, PM25_FILTER))
    ozone = (
        _compute_daily_ozone_maxima(tables)
        .withColumnRenamed("max_mean", "value")
        .select(particulates.columns)
    )
    return air_quality_index(particulates.union(ozone))
