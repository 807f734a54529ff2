"""Reports on states and their neighbouring states."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.catalog import PM25_FILTER
from airshed.operators.geography import EXTENDED, STRICT, neighborhood_lists
from airshed.operators.graphs import shortest_paths
from airshed.operators.series import site_days
from airshed.periods import Period
from airshed.sources.tables import Tables


def compute_state_and_region_means(
    concentrations: DataFrame, members: DataFrame
) -> DataFrame:
    """Average daily site means over each state and its neighbourhood, for one parameter and one adjacency graph.

    Sites are pre-aggregated by state, so the join replicates only state totals for each neighbour.
    """
    state_days = (
        site_days(concentrations, "state_fips")
        .groupBy(F.col("state_fips").alias("member_fips"), "obs_date")
        .agg(F.count("*").alias("n_sites"), F.sum("value").alias("total"))
    )
    return (
        state_days.join(members, "member_fips")
        .groupBy("abbr", "obs_date")
        .agg(
            F.sum("n_sites").alias("region_sites"),
            F.expr("sum(total) / sum(n_sites) AS region_mean"),
            F.expr("sum(IF(member = abbr, n_sites, 0)) AS own_sites"),
            F.expr("max(IF(member = abbr, total / n_sites, NULL)) AS own_mean"),
        )
    )


def count_sites_by_hops(readings: DataFrame, members: DataFrame) -> DataFrame:
    """Count the states and sites at each distance in ``hops`` from every state, for one adjacency graph."""
    paths = shortest_paths(members.selectExpr("abbr AS source", "member AS target"))
    site_counts = readings.groupBy(F.col("state_fips").alias("fips")).agg(
        F.count_distinct("site_id").alias("sites")
    )
    target_counts = (
        members.filter("member = abbr")
        .join(site_counts, "fips")
        .selectExpr("abbr AS target", "sites")
    )
    return (
        paths.join(target_counts, "target", "left")
        .groupBy(F.col("source").alias("abbr"), "hops")
        .agg(
            F.count("*").alias("n_states"),
            F.coalesce(F.sum("sites"), F.lit(0)).alias("n_sites"),
        )
        .withColumn(
            "sites_within",
            F.sum("n_sites").over(Window.partitionBy("abbr").orderBy("hops")),
        )
    )


def state_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each state's strict and extended neighbourhoods as codes, abbreviations and names."""
    return neighborhood_lists(Tables(spark, data_dir).neighborhoods())


def neighborhood_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's daily mean PM2.5 with that of its extended neighbourhood."""
    tables = Tables(spark, data_dir)
    return compute_state_and_region_means(
        tables.concentrations(Period.DAILY, PM25_FILTER),
        tables.neighborhoods([EXTENDED]),
    )


def state_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each state's neighbourhood one hop at a time and count the sites that each hop adds to an export."""
    tables = Tables(spark, data_dir)
    return count_sites_by_hops(
        tables.readings(Period.DAILY), tables.neighborhoods([STRICT])
    )
