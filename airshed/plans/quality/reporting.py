"""Reporting checks for hourly monitors: duplicates, gaps, completeness and unit changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.times import hour_number, hour_start
from airshed.operators.joins import broadcast_if_small
from airshed.operators.readings import MONITOR, with_times
from airshed.operators.series import COMPLETE_DAY_HOURS
from airshed.periods import Period
from airshed.sources.tables import Tables
from airshed.tasks import in_bounded_tasks


@in_bounded_tasks
def repeats(readings: DataFrame) -> DataFrame:
    """Find duplicate readings by monitor and start time. ``n_versions`` is 1 if their measurements and units match."""
    return (
        with_times(readings)
        .groupBy(*MONITOR, "dateon")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct("measurement", "unit_label")).alias("n_versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter("n_rows > 1")
    )


def build_hour_bitmasks(readings: DataFrame) -> DataFrame:
    """Build an ``hour_bits`` bitmask per monitor and date, with a bit set for each hour that has a measurement.

    This shuffles one integer instead of up to 24 rows.
    """
    hour_bit = F.expr("IF(measurement IS NULL, 0, shiftleft(1, hour))")
    return (
        with_times(readings)
        .groupBy(*MONITOR, "obs_date")
        .agg(F.bit_or(hour_bit).alias("hour_bits"))
    )


def compute_monthly_completeness(readings: DataFrame) -> DataFrame:
    """Compute measured hours, complete days and the fraction of hours measured, per monitor and month."""
    n_hours = F.bit_count("hour_bits")
    return (
        build_hour_bitmasks(readings)
        .groupBy(*MONITOR, F.trunc("obs_date", "month").alias("month_start"))
        .agg(
            F.sum(n_hours).alias("hours_measured"),
            F.count_if(n_hours >= COMPLETE_DAY_HOURS).alias("complete_days"),
        )
        .withColumn(
            "capture", F.expr("hours_measured / (24 * day(last_day(month_start)))")
        )
    )


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps of any length between each monitor's measured hours."""
    bitmask = F.col("hour_bits")
    hours = F.filter(
        F.sequence(F.lit(0), F.lit(23)), lambda hour: F.getbit(bitmask, hour) == 1
    )
    daily_masks = build_hour_bitmasks(
        readings.filter("measurement IS NOT NULL")
    ).repartition(*MONITOR)
    daily_hours = daily_masks.withColumn(
        "hours", F.transform(hours, lambda hour: hour_number(F.col("obs_date"), hour))
    )
    prev_last_hour = F.lag(F.array_max("hours")).over(
        Window.partitionBy(*MONITOR).orderBy("obs_date")
    )
    return (
        daily_hours.withColumn("earlier", F.array_prepend("hours", prev_last_hour))
        .select(
            *MONITOR,
            F.inline(F.arrays_zip("earlier", "hours")).alias("before", "after"),
        )
        .filter("after - before > 1")
        .select(
            *MONITOR,
            hour_start(F.col("before") + 1).alias("gap_start"),
            hour_start(F.col("after") - 1).alias("gap_end"),
            F.expr("bigint(after - before - 1) AS missing_hours"),
        )
    )


def find_unit_periods(readings: DataFrame, units: DataFrame) -> DataFrame:
    """Find runs of reporting dates over which a monitor's most frequent known unit is unchanged.

    Ties within a date go to the unit that sorts first.
    """
    unit_counts = (
        with_times(readings)
        .join(broadcast_if_small(units), "unit_label")
        .groupBy(*MONITOR, "obs_date", "short_unit")
        .count()
    )
    modal_unit = F.min(F.struct(-F.col("count"), "short_unit"))["short_unit"]
    daily_units = (
        unit_counts.repartition(*MONITOR)
        .groupBy(*MONITOR, "obs_date")
        .agg(modal_unit.alias("short_unit"))
    )
    monitor_window = Window.partitionBy(*MONITOR).orderBy("obs_date")
    boundary_flags = {
        "changes": F.col("short_unit") != F.lag("short_unit").over(monitor_window),
        "is_last": F.lead("obs_date").over(monitor_window).isNull(),
    }
    return (
        daily_units.withColumns(boundary_flags)
        .withColumn("run_no", F.count_if("changes").over(monitor_window))
        .groupBy(*MONITOR, "run_no", "short_unit")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.count("*").alias("n_days"),
            F.bool_or("is_last").alias("is_current"),
        )
        .select(
            *MONITOR, "first_date", "last_date", "short_unit", "n_days", "is_current"
        )
    )


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicated monitor-hours, which get extra weight in exported means."""
    return repeats(Tables(spark, data_dir).readings(Period.HOURLY))


def monitor_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly data capture per hourly monitor, to decide which series are complete enough to use."""
    return compute_monthly_completeness(Tables(spark, data_dir).readings(Period.HOURLY))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals in which an hourly monitor reported no measurements."""
    return find_gaps(Tables(spark, data_dir).readings(Period.HOURLY))


def unit_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each hourly monitor's reporting unit as validity periods."""
    tables = Tables(spark, data_dir)
    return find_unit_periods(tables.readings(Period.HOURLY), tables.read("unit_labels"))
