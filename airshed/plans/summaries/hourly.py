"""Time series and profiles built from hourly concentrations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.catalog import OZONE
from airshed.functions.times import hour_date, hour_of_day, hour_start
from airshed.functions.units import Unit
from airshed.operators.readings import SERIES
from airshed.operators.series import COMPLETE_DAY_HOURS, hourly_site_means
from airshed.periods import Period
from airshed.sources.tables import Tables
from airshed.tasks import in_bounded_tasks

QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compute_daily_stats(concentrations: DataFrame) -> DataFrame:
    """Compute each site's daily mean and maximum. Hours are weighted equally, regardless of instrument count."""
    return (
        hourly_site_means(concentrations)
        .groupBy(*SERIES, hour_date(F.col("hour_no")).alias("obs_date"))
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
        .withColumn("is_complete", F.col("n_hours") >= COMPLETE_DAY_HOURS)
    )


@in_bounded_tasks
def daily_max_running_mean(
    concentrations: DataFrame, hours: int = 8, min_hours: int = 6
) -> DataFrame:
    """Compute the maximum ``hours``-hour rolling mean among the ``n_windows`` valid windows starting on each date.

    A window may start at an hour without a reading, so each site-hour is exploded into all windows that cover it.
    """
    window_starts = F.explode(F.sequence(F.col("hour_no") - (hours - 1), "hour_no"))
    return (
        hourly_site_means(concentrations)
        .repartition(*SERIES)
        .withColumn("start", window_starts)
        .groupBy(*SERIES, "start")
        .agg(F.avg("value").alias("mean"), F.count("*").alias("n_hours"))
        .filter(F.col("n_hours") >= min_hours)
        .groupBy(*SERIES, hour_date(F.col("start")).alias("obs_date"))
        .agg(F.count("*").alias("n_windows"), F.max("mean").alias("max_mean"))
    )


def compute_diurnal_profiles(concentrations: DataFrame) -> DataFrame:
    """Compute each site's mean and exact median by hour of day, separately for weekdays and weekends."""
    hour_no = F.col("hour_no")
    is_weekend = F.weekday(hour_date(hour_no)) >= 5
    return (
        hourly_site_means(concentrations)
        .repartition(*SERIES)
        .groupBy(
            *SERIES, is_weekend.alias("is_weekend"), hour_of_day(hour_no).alias("hour")
        )
        .agg(
            F.count("*").alias("n_days"),
            F.avg("value").alias("mean_value"),
            F.median("value").alias("median_value"),
        )
    )


def interpolate_gaps(concentrations: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Return hourly site means, linearly interpolating gaps of up to ``max_gap_hours`` hours."""
    series_window = Window.partitionBy(*SERIES).orderBy("hour_no")
    deltas_to_next = {
        "span": F.lead("hour_no").over(series_window) - F.col("hour_no"),
        "rise": F.lead("value").over(series_window) - F.col("value"),
    }
    gap_hours = F.col("span") - 1
    steps = F.sequence(
        F.lit(0), F.when(gap_hours <= max_gap_hours, gap_hours).otherwise(0)
    )
    return (
        hourly_site_means(concentrations)
        .withColumns(deltas_to_next)
        .withColumn("step", F.explode(steps))
        .select(
            *SERIES,
            hour_start(F.col("hour_no") + F.col("step")).alias("dateon"),
            F.expr("IF(step = 0, value, value + rise * step / span) AS value"),
            F.expr("step > 0 AS is_filled"),
        )
    )


def estimate_yearly_quantiles(concentrations: DataFrame) -> DataFrame:
    """Estimate ``QUANTILES`` per parameter, state and year, using a sketch of bounded size."""
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return concentrations.groupBy(
        "parameter_code",
        F.col("state_fips").alias("state_code"),
        F.year("obs_date").alias("year"),
    ).agg(
        F.count("*").alias("n_values"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def daily_from_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily site means and maxima from the hourly readings, with a completeness flag."""
    return compute_daily_stats(Tables(spark, data_dir).concentrations(Period.HOURLY))


def ozone_daily_max_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily maximum 8-hour ozone mean, the metric compared against models and limits."""
    ozone = Tables(spark, data_dir).concentrations(Period.HOURLY, OZONE, unit=Unit.PPB)
    return daily_max_running_mean(ozone).selectExpr(
        "site_id", "obs_date", "n_windows", "max_mean AS max_8h_ppb"
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diurnal profile of each site and pollutant, for weekdays and weekends."""
    return compute_diurnal_profiles(
        Tables(spark, data_dir).concentrations(Period.HOURLY)
    )


def short_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of up to three hours in hourly site series and flag the filled rows."""
    return interpolate_gaps(Tables(spark, data_dir).concentrations(Period.HOURLY))


def approx_concentration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of hourly concentrations per pollutant, state and year."""
    return estimate_yearly_quantiles(
        Tables(spark, data_dir).concentrations(Period.HOURLY)
    )
