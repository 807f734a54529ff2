"""Nearest-neighbour search and proximity clustering for sites."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.sphere import has_valid_coordinates
from airshed.operators.graphs import connected_components
from airshed.operators.joins import join_skewed_lookup
from airshed.operators.nearest import PointIndex
from airshed.operators.proximity import proximity_links
from airshed.operators.sites import select_site_positions, site_locations
from airshed.periods import Period
from airshed.scratch import materialize
from airshed.sources.tables import Tables
from airshed.tasks import in_bounded_tasks


@in_bounded_tasks
def nearest_other_sites(readings: DataFrame, k: int = 3) -> DataFrame:
    """Find each site's ``k`` nearest sites with the same parameter, at any distance. Ties go to the lower site ID."""
    sites = materialize(
        select_site_positions(
            readings.filter(has_valid_coordinates()), ["parameter_code"]
        ),
        "sites",
    )
    site_index = PointIndex(
        sites.withColumnRenamed("site_id", "point_id"), k + 1, within=["parameter_code"]
    )
    neighbors_with_self = site_index.nearest(sites, ["site_id"], decimals=6)
    rank = F.row_number().over(
        Window.partitionBy("parameter_code", "site_id").orderBy("neighbor_rank")
    )
    return (
        neighbors_with_self.filter("point_id != site_id")
        .withColumn("neighbor_rank", rank)
        .filter(F.col("neighbor_rank") <= k)
        .selectExpr(
            "parameter_code",
            "site_id",
            "neighbor_rank",
            "point_id AS neighbor_id",
            "distance_km",
        )
    )


def cluster_nearby_sites(readings: DataFrame, radius_km: float = 0.25) -> DataFrame:
    """Cluster sites into connected components, linking sites with positions at most ``radius_km`` apart."""
    locations = materialize(site_locations(readings), "site-positions")
    points = locations.filter(has_valid_coordinates()).withColumnRenamed(
        "site_id", "point_id"
    )
    non_root_sites = connected_components(proximity_links(points, radius_km)).toDF(
        "site_id", "cluster_id"
    )
    non_root_counts = non_root_sites.groupBy("cluster_id").agg(
        F.count("*").alias("n_followers")
    )
    clustered = (
        locations.select("site_id")
        .distinct()
        .join(non_root_sites, "site_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "site_id"))
    )
    return join_skewed_lookup(
        clustered, non_root_counts, ["cluster_id"], "left"
    ).selectExpr(
        "site_id", "cluster_id", "1 + coalesce(n_followers, 0) AS cluster_size"
    )


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's three nearest sites measuring the same parameter, for substitution and cross-checks."""
    return nearest_other_sites(Tables(spark, data_dir).readings(Period.DAILY))


def nearby_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group site IDs that refer to the same location, such as renumbered, relocated or adjacent sites."""
    return cluster_nearby_sites(Tables(spark, data_dir).all_readings())
