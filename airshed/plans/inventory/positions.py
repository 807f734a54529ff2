"""Coordinate conflicts that distort exports: sites with multiple positions, and positions shared by multiple sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.large_groups import number_rows
from airshed.operators.readings import MONITOR, POSITION
from airshed.operators.sites import site_locations, standardize_site_positions
from airshed.periods import Period
from airshed.scratch import materialize
from airshed.sources.tables import Tables


def find_additional_positions(readings: DataFrame) -> DataFrame:
    """Return all but each site's first position, ranked by longitude then latitude. ``is_chosen`` flags the last."""
    positions = materialize(
        site_locations(readings.dropna(subset=list(POSITION))), "site-positions"
    )
    return (
        number_rows(positions, ["site_id"], POSITION)
        .filter("row_no > 1")
        .selectExpr(
            "site_id",
            "int(row_no) AS position_no",
            *POSITION,
            "row_no = group_size AS is_chosen"
        )
    )


def find_shared_positions(readings: DataFrame) -> DataFrame:
    """Return positions where multiple sites report the same parameter, with the sorted site IDs."""
    site_counts = (
        readings.dropna(subset=list(POSITION))
        .groupBy("parameter_code", *POSITION, "site_id")
        .count()
    )
    return (
        site_counts.groupBy("parameter_code", *POSITION)
        .agg(
            F.sort_array(F.collect_list("site_id")).alias("site_ids"),
            F.sum("count").alias("n_rows"),
        )
        .filter("size(site_ids) > 1")
    )


def coordinate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites reported at more than one position, and choose a canonical position for each."""
    return find_additional_positions(Tables(spark, data_dir).all_readings())


def shared_position_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions shared by several sites, which AMET value files silently average together."""
    return find_shared_positions(Tables(spark, data_dir).all_readings())


def unify_site_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each site's canonical position to all its daily readings, which also fills in missing coordinates."""
    readings = standardize_site_positions(
        Tables(spark, data_dir).readings(Period.DAILY)
    )
    return readings.selectExpr(
        *MONITOR, *POSITION, "date_local", "measurement AS value", "unit_label"
    )
