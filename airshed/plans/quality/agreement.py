"""Consistency checks between series that are expected to agree."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.values import TOLERANCE
from airshed.operators.joins import join_skewed_lookup
from airshed.operators.readings import MONITOR, SERIES
from airshed.periods import Period
from airshed.scratch import materialize
from airshed.sources.tables import Tables


def compute_instrument_agreement(concentrations: DataFrame) -> DataFrame:
    """Compare each instrument with its site's primary instrument (lowest POC) over the hours both reported."""
    collocated_series = (
        concentrations.groupBy(*SERIES)
        .agg(F.min("poc").alias("primary_poc"), F.max("poc").alias("last_poc"))
        .filter("primary_poc < last_poc")
    )
    # Most sites have one instrument. Filtering them out first keeps most rows out of the shuffle.
    collocated_readings = join_skewed_lookup(concentrations, collocated_series, SERIES)
    means = collocated_readings.groupBy(*MONITOR, "primary_poc", "hour_no").agg(
        F.avg("value").alias("value")
    )
    hourly_means = materialize(means, "instrument-hours")
    primary = hourly_means.filter("poc = primary_poc").selectExpr(
        *SERIES, "hour_no", "value AS primary_value"
    )
    return (
        join_skewed_lookup(
            hourly_means.filter("poc != primary_poc"), primary, [*SERIES, "hour_no"]
        )
        .groupBy(*MONITOR, "primary_poc")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("primary_value").alias("primary_mean"),
            F.avg("value").alias("other_mean"),
            F.expr("sqrt(avg(pow(value - primary_value, 2))) AS rms_difference"),
        )
    )


def reconcile_daily_means(
    hourly: DataFrame, daily: DataFrame, relative_error: float = 0.05
) -> DataFrame:
    """Compare each hourly monitor's computed daily mean with the reported one and assign a reconciliation status."""
    mean_aggs = (
        F.avg(F.when(F.col("time_average") == period, F.col("value"))).alias(
            f"{period}_mean"
        )
        for period in Period
    )
    daily_means = (
        hourly.unionByName(daily).groupBy(*MONITOR, "obs_date").agg(*mean_aggs)
    )
    computed = F.col("hourly_mean")
    reported = F.col("daily_mean")
    status = (
        F.when(reported.isNull(), "hourly_only")
        .when(computed.isNull(), "daily_only")
        .when(
            F.abs(computed - reported) <= relative_error * F.abs(reported) + TOLERANCE,
            "agree",
        )
        .otherwise("differ")
    )
    is_hourly = F.count(computed).over(Window.partitionBy(*MONITOR)) > 0
    return (
        daily_means.withColumns({"status": status, "is_hourly": is_hourly})
        .filter("is_hourly")
        .drop("is_hourly")
    )


def collocated_instrument_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well a site's secondary instruments agree with its primary one, before exports average them."""
    return compute_instrument_agreement(
        Tables(spark, data_dir).concentrations(Period.HOURLY)
    )


def hourly_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the reported daily means with the hourly readings of the same monitors."""
    tables = Tables(spark, data_dir)
    return reconcile_daily_means(
        tables.concentrations(Period.HOURLY), tables.concentrations(Period.DAILY)
    )
