"""PM2.5 summaries: yearly statistics, speciation, and a series merged from three measurement methods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import PM25_CONTINUOUS, PM25_FILTER, PM25_RAW
from airshed.functions.values import TOLERANCE
from airshed.operators.series import pivot_parameters, site_days, three_year_mean
from airshed.periods import Period
from airshed.sources.tables import Tables

DAILY_LIMIT_UG_M3 = 35
COMPONENTS = {"sulfate": "88403", "organic": "88305", "elemental": "88307"}
METHODS_BY_PREFERENCE = (PM25_FILTER, PM25_CONTINUOUS, PM25_RAW)


def compute_three_year_summary(
    concentrations: DataFrame, daily_limit: float = DAILY_LIMIT_UG_M3
) -> DataFrame:
    """Compute each site's yearly mean, 98th percentile and exceedance day count for a single parameter."""
    sorted_values = F.sort_array(F.collect_list("value"))
    yearly_stats = (
        site_days(concentrations)
        .repartition("site_id")
        .groupBy("site_id", F.year("obs_date").alias("year"))
        .agg(
            F.count("*").alias("n_days"),
            F.avg("value").alias("annual_mean"),
            F.element_at(
                sorted_values, F.expr("int((98 * count(*) + 99) DIV 100)")
            ).alias("p98"),
            F.count_if(F.col("value") - daily_limit > TOLERANCE).alias("high_days"),
        )
    )
    return yearly_stats.withColumns(
        {"mean_3y": three_year_mean("annual_mean"), "p98_3y": three_year_mean("p98")}
    )


def compute_mass_fractions(concentrations: DataFrame) -> DataFrame:
    """Compute component mass fractions per site and year, using only dates with total mass and every component."""
    daily_wide = pivot_parameters(
        concentrations, ["site_id", "obs_date"], {"mass": PM25_FILTER, **COMPONENTS}
    )
    mean_mass = F.avg("mass")
    fractions = (
        F.when(mean_mass > TOLERANCE, F.avg(name) / mean_mass).alias(f"{name}_share")
        for name in COMPONENTS
    )
    return (
        daily_wide.dropna()
        .groupBy("site_id", F.year("obs_date").alias("year"))
        .agg(F.count("*").alias("n_days"), mean_mass.alias("mean_mass"), *fractions)
    )


def select_preferred_series(
    concentrations: DataFrame, methods: Sequence[str] = METHODS_BY_PREFERENCE
) -> DataFrame:
    """Select each site-day's value from the first parameter code in ``methods`` with data, never blending methods."""
    daily_wide = pivot_parameters(
        concentrations, ["site_id", "obs_date"], {code: code for code in methods}
    )
    return daily_wide.select(
        "site_id",
        "obs_date",
        F.coalesce(*(F.when(F.isnotnull(code), code) for code in methods)).alias(
            "parameter_code"
        ),
        F.coalesce(*methods).alias("value"),
        sum(F.isnotnull(code).cast("bigint") for code in methods).alias("n_methods"),
    )


def pm25_three_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's annual PM2.5 mean, 98th percentile and exceedance days, with three-year averages."""
    return compute_three_year_summary(
        Tables(spark, data_dir).concentrations(Period.DAILY, PM25_FILTER)
    )


def speciation_mass_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sulfate, organic carbon and elemental carbon fractions of each site's PM2.5 mass."""
    return compute_mass_fractions(Tables(spark, data_dir).concentrations(Period.DAILY))


def pm25_preferred_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the three PM2.5 parameters into one daily series per site, preferring the filter method."""
    return select_preferred_series(Tables(spark, data_dir).concentrations(Period.DAILY))
