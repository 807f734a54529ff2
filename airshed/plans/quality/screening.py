"""Detect implausible hourly readings: stuck values and spikes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.times import hour_start
from airshed.functions.values import TOLERANCE
from airshed.operators.joins import join_skewed_lookup
from airshed.operators.large_groups import apply_by_group_size, distributed_medians
from airshed.operators.readings import MONITOR, with_times
from airshed.periods import Period
from airshed.sources.tables import Tables
from airshed.tasks import in_bounded_tasks

# Converts the median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_SCALE_FACTOR = 1.4826
_MONITOR_MONTH_KEY = [*MONITOR, "month_start"]


@in_bounded_tasks
def constant_runs(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours in which a monitor's hourly maximum is identical."""
    hourly_max = (
        with_times(readings.filter("measurement IS NOT NULL"))
        .groupBy(*MONITOR, "hour_no")
        .agg(F.max("measurement").alias("value"))
    )
    # Gaps and islands: for a given value, the hour minus its row number is constant within a run.
    row_number = F.row_number().over(
        Window.partitionBy(*MONITOR, "value").orderBy("hour_no")
    )
    return (
        hourly_max.repartition(*MONITOR)
        .withColumn("run_id", F.col("hour_no") - row_number)
        .groupBy(*MONITOR, "value", "run_id")
        .agg(
            hour_start(F.min("hour_no")).alias("run_start"),
            hour_start(F.max("hour_no")).alias("run_end"),
            F.count("*").alias("n_hours"),
        )
        .filter(F.col("n_hours") >= min_hours)
        .select(*MONITOR, "run_start", "run_end", "n_hours", "value")
    )


def detect_spikes(
    concentrations: DataFrame, z_threshold: float = 6.0, min_rows: int = 24
) -> DataFrame:
    """Return readings more than ``z_threshold`` robust standard deviations from their monitor's monthly median.

    Months with fewer than ``min_rows`` readings or a near-zero MAD give no reliable baseline and are skipped.
    """
    rows = concentrations.select(
        *MONITOR, F.trunc("obs_date", "month").alias("month_start"), "dateon", "value"
    )
    max_deviation = z_threshold * _MAD_SCALE_FACTOR * F.col("month_mad")
    return (
        apply_by_group_size(
            rows,
            _MONITOR_MONTH_KEY,
            _median_and_mad_by_window,
            _median_and_mad_by_sorting,
        )
        .filter((F.col("n_rows") >= min_rows) & (F.col("month_mad") > TOLERANCE))
        .filter(F.expr("abs(value - month_median)") > max_deviation)
        .select(*MONITOR, "dateon", "value", "month_median", "month_mad")
    )


def _median_and_mad_by_window(rows: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_MONITOR_MONTH_KEY)
    with_stats = rows.withColumns(
        {
            "month_median": F.median("value").over(window),
            "n_rows": F.count("*").over(window),
        }
    )
    return with_stats.withColumn(
        "month_mad", F.median(F.expr("abs(value - month_median)")).over(window)
    )


def _median_and_mad_by_sorting(rows: DataFrame) -> DataFrame:
    group_sizes = rows.groupBy(_MONITOR_MONTH_KEY).agg(F.count("*").alias("n_rows"))
    medians = distributed_medians(
        rows, _MONITOR_MONTH_KEY, F.col("value"), "month_median"
    )
    with_stats = join_skewed_lookup(
        rows, medians.join(group_sizes, _MONITOR_MONTH_KEY), _MONITOR_MONTH_KEY
    )
    mads = distributed_medians(
        with_stats, _MONITOR_MONTH_KEY, F.expr("abs(value - month_median)"), "month_mad"
    )
    return join_skewed_lookup(with_stats, mads, _MONITOR_MONTH_KEY)


def stuck_instrument_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments that reported the same value for six or more consecutive hours."""
    return constant_runs(Tables(spark, data_dir).readings(Period.HOURLY))


def spike_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly readings far from their monitor's monthly median, for review before export."""
    return detect_spikes(Tables(spark, data_dir).concentrations(Period.HOURLY))
