"""Multi-pollutant summaries per site: a wide table and pairwise correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import OZONE, PM10, PM25_CONTINUOUS, PM25_FILTER
from airshed.functions.values import TOLERANCE
from airshed.operators.series import pivot_parameters, hourly_site_means
from airshed.periods import Period
from airshed.sources.tables import Tables

MAIN_POLLUTANTS = {
    "co": "42101",
    "no2": "42602",
    "nox": "42603",
    "o3": OZONE,
    "so2": "42401",
    "pm25_frm": PM25_FILTER,
    "pm25_nonfrm": PM25_CONTINUOUS,
    "pm10": PM10,
}


def compute_correlations(concentrations: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute the Pearson correlation per site and parameter pair over shared hours; null if either is constant.

    Pairs are generated from one array per site and hour, whose length is bounded by the catalog size.
    """
    measurements = F.sort_array(F.collect_list(F.struct("parameter_code", "value")))
    pairs = (
        hourly_site_means(concentrations)
        .repartition("site_id")
        .groupBy("site_id", "hour_no")
        .agg(measurements.alias("measured"))
        .selectExpr("site_id", "measured", "posexplode(measured) AS (place, b)")
        .selectExpr("site_id", "explode(slice(measured, 1, place)) AS a", "b")
    )
    a, b = F.col("a.value"), F.col("b.value")
    both_vary = F.least(F.max(a) - F.min(a), F.max(b) - F.min(b)) > TOLERANCE
    coefficient = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    clamped_coefficient = F.when(
        F.abs(coefficient) > 1, F.signum(coefficient)
    ).otherwise(coefficient)
    return (
        pairs.groupBy(
            "site_id",
            F.col("a.parameter_code").alias("parameter_a"),
            F.col("b.parameter_code").alias("parameter_b"),
        )
        .agg(
            F.count("*").alias("n_hours"),
            F.when(both_vary, clamped_coefficient).alias("correlation"),
        )
        .filter(F.col("n_hours") >= min_hours)
    )


def pollutant_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the main pollutants into columns in ug/m3, with one row per site and hour."""
    concentrations = Tables(spark, data_dir).concentrations(Period.HOURLY)
    return pivot_parameters(concentrations, ["site_id", "dateon"], MAIN_POLLUTANTS)


def pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the pollutants at each site."""
    return compute_correlations(Tables(spark, data_dir).concentrations(Period.HOURLY))
