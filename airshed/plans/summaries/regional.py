"""Rollups, rankings and samples of daily concentrations by state and county."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.operators.joins import broadcast_if_small
from airshed.operators.readings import SERIES
from airshed.operators.series import site_days
from airshed.periods import Period
from airshed.sources.tables import Tables


def compute_monthly_rollup(concentrations: DataFrame, states: DataFrame) -> DataFrame:
    """Aggregate site-days per parameter and month at three levels: ``county``, ``state`` and ``all``."""
    month_keys = ["parameter_code", "month_start"]
    county_keys = [*month_keys, "state_fips", "county_fips"]
    site_months = (
        site_days(concentrations, "state_fips", "county_fips")
        .withColumn("month_start", F.trunc("obs_date", "month"))
        .groupBy(*county_keys, "site_id")
        .agg(
            F.count("*").alias("n_days"),
            F.sum("value").alias("total"),
            F.max("value").alias("greatest"),
        )
    )
    metrics = {
        "n_sites": F.count_distinct("site_id"),
        "n_site_days": F.sum("n_days"),
        "mean_value": F.sum("total") / F.sum("n_days"),
        "max_value": F.max("greatest"),
    }
    area_level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'all' END AS area_level"
    )
    state_names = states.selectExpr("fips AS state_fips", "state_name")
    return (
        site_months.groupingSets(
            [county_keys, county_keys[:-1], month_keys], *county_keys
        )
        .agg(area_level, *(metric.alias(name) for name, metric in metrics.items()))
        .join(broadcast_if_small(state_names), "state_fips", "left")
        .selectExpr(
            *month_keys,
            "area_level",
            "state_fips AS state_code",
            "county_fips AS county_code",
            "state_name",
            *metrics
        )
    )


def get_most_polluted_sites(concentrations: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` sites by annual mean for each state, parameter and year.

    Spark applies the rank limit within each task before the shuffle, so states with many sites don't cause skew.
    """
    annual_means = (
        site_days(concentrations, "state_fips")
        .groupBy(
            F.col("state_fips").alias("state_code"),
            *SERIES,
            F.year("obs_date").alias("year")
        )
        .agg(F.avg("value").alias("annual_mean"), F.count("*").alias("n_days"))
    )
    partition_keys = ("state_code", "parameter_code", "year")
    # Round so that means differing only by floating-point summation order are treated as ties.
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        F.round("annual_mean", 9).desc(), "site_id"
    )
    ranked = annual_means.withColumn(
        "site_rank", F.row_number().over(rank_window)
    ).filter(F.col("site_rank") <= top_n)
    return ranked.select(
        *partition_keys, "site_rank", "site_id", "annual_mean", "n_days"
    )


def stratified_sample(
    concentrations: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample site-days without replacement from each state and parameter.

    Site-days are ordered by a hash of their key, so the sample doesn't depend on row order or partitioning.
    """
    daily_means = site_days(concentrations, "state_fips").withColumnRenamed(
        "state_fips", "state_code"
    )
    stratum_keys = ["state_code", "parameter_code"]
    key_hash = F.xxhash64(F.lit(seed), *SERIES, "obs_date")
    sample_rank = F.row_number().over(
        Window.partitionBy(stratum_keys).orderBy(key_hash, "site_id", "obs_date")
    )
    # Counting values rather than rows lets both branches reuse the same site-day shuffle.
    sizes = daily_means.groupBy(stratum_keys).agg(
        F.count("value").alias("stratum_size")
    )
    sampled = daily_means.withColumn("draw", sample_rank).filter(
        F.col("draw") <= per_stratum
    )
    return sampled.join(sizes, stratum_keys).select(
        *SERIES, "obs_date", "state_code", "value", "stratum_size"
    )


def regional_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every pollutant by month for counties, states and the whole network."""
    tables = Tables(spark, data_dir)
    return compute_monthly_rollup(
        tables.concentrations(Period.DAILY), tables.read("state_codes")
    )


def top_sites_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most polluted sites in each state, per pollutant and year."""
    return get_most_polluted_sites(Tables(spark, data_dir).concentrations(Period.DAILY))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of daily site means from every state and pollutant for manual review."""
    return stratified_sample(Tables(spark, data_dir).concentrations(Period.DAILY))
