"""Inventory of the parameters, sites and monitors in the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.readings import MONITOR, with_times
from airshed.periods import Period
from airshed.sources.tables import Tables

# 16,384 buckets give a standard error below 1%, with a HyperLogLog sketch of at most 16 KB.
_SKETCH_BITS = 14


def parameters(readings: DataFrame) -> DataFrame:
    """Return distinct parameter name and code pairs. Names are compared exactly, so each spelling gets a row."""
    return readings.select("parameter_name", "parameter_code").distinct()


def sites(readings: DataFrame) -> DataFrame:
    """Return each site key with flags for whether it has hourly and daily rows."""
    period_flags = (
        F.bool_or(F.col("time_average") == period).alias(f"in_{period}")
        for period in Period
    )
    return readings.groupBy("site_id").agg(*period_flags)


def monitors(readings: DataFrame, objectives: DataFrame) -> DataFrame:
    """Return row counts and the range of valid dates for each monitor with readings or an objective record."""
    date = F.when(F.col("valid_time"), F.col("date_local").try_cast("date"))
    reading_stats = (
        readings.withColumn("obs_date", date)
        .groupBy(*MONITOR)
        .agg(
            *(
                F.count_if(F.col("time_average") == period).alias(f"{period}_rows")
                for period in Period
            ),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
    )
    objective_records = objectives.select(
        *MONITOR, F.lit(True).alias("has_record"), "monitor_objective"
    )
    joined = reading_stats.join(objective_records, list(MONITOR), "full")
    return joined.fillna({"hourly_rows": 0, "daily_rows": 0, "has_record": False})


def estimate_coverage(readings: DataFrame) -> DataFrame:
    """Count non-null measurements and estimate their distinct sites and site-days per parameter and year.

    Rows with a null year are rollups across all years, computed by merging the yearly sketches to avoid a rescan.
    """
    yearly_sketches = (
        with_times(readings.filter("measurement IS NOT NULL"))
        .groupBy("parameter_code", F.year("obs_date").alias("year"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("site_id"), _SKETCH_BITS).alias("sites"),
            F.hll_sketch_agg(F.xxhash64("site_id", "date_local"), _SKETCH_BITS).alias(
                "site_days"
            ),
        )
    )
    grouping_sets = [["parameter_code", "year"], ["parameter_code"]]
    return yearly_sketches.groupingSets(grouping_sets, "parameter_code", "year").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("sites", "site_days")
        ),
    )


def distinct_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parameter names and codes in the data, to help choose what to export."""
    return parameters(Tables(spark, data_dir).all_readings())


def distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the site keys in the hourly and daily data."""
    return sites(Tables(spark, data_dir).all_readings())


def monitor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all monitors, showing which a by-objective export would drop and which have no readings."""
    tables = Tables(spark, data_dir)
    return monitors(tables.all_readings(), tables.objectives())


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many sites and site-days each parameter covers, by year and overall."""
    return estimate_coverage(Tables(spark, data_dir).all_readings())
