"""Aggregate and interpolate readings onto regular longitude/latitude grids, for maps and model comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import PM25_FILTER
from airshed.functions.sphere import has_valid_coordinates
from airshed.operators.nearest import PointIndex
from airshed.operators.series import site_days
from airshed.operators.sites import compute_yearly_site_means
from airshed.periods import Period
from airshed.scratch import materialize
from airshed.sources.tables import Tables


def compute_cell_means(
    concentrations: DataFrame, cells_per_degree: int = 2
) -> DataFrame:
    """Average daily site means per grid cell, so that sites have equal weight regardless of instrument count."""
    cell_cols = {
        "cell_x": F.floor(cells_per_degree * F.col("longitude")).cast("int"),
        "cell_y": F.floor(cells_per_degree * F.col("latitude")).cast("int"),
    }
    return (
        site_days(
            concentrations.filter(has_valid_coordinates()).withColumns(cell_cols),
            *cell_cols,
        )
        .groupBy("parameter_code", "obs_date", *cell_cols)
        .agg(F.count("*").alias("n_sites"), F.avg("value").alias("value"))
    )


def interpolate_idw_surface(
    site_means: DataFrame, points_per_degree: int = 4, k: int = 8
) -> DataFrame:
    """Interpolate yearly site means onto the grid points within each year's bounding box.

    Each point uses its ``k`` nearest sites, weighted by inverse squared distance. Distances are clamped to a
    minimum of 1 km.
    """
    site_means = materialize(site_means, "site-levels")
    grid_bounds = (
        F.expr(
            f"int({round_fn}({points_per_degree} * {agg_fn}({coordinate}))) AS {agg_fn}_{axis}"
        )
        for axis, coordinate in (("x", "longitude"), ("y", "latitude"))
        for agg_fn, round_fn in (("min", "ceil"), ("max", "floor"))
    )
    grid = (
        site_means.groupBy("year")
        .agg(*grid_bounds)
        .filter("min_x <= max_x AND min_y <= max_y")
        .selectExpr("*", "explode(sequence(min_x, max_x)) AS grid_x")
        .selectExpr("year", "grid_x", "explode(sequence(min_y, max_y)) AS grid_y")
        .withColumn("longitude", F.col("grid_x") / points_per_degree)
        .withColumn("latitude", F.col("grid_y") / points_per_degree)
    )
    site_index = PointIndex(
        site_means.withColumnRenamed("site_id", "point_id"), k, within=["year"]
    )
    weight = F.expr("1 / pow(greatest(distance_km, 1D), 2)")
    return (
        site_index.nearest(grid, ["grid_x", "grid_y"])
        .groupBy("year", "grid_x", "grid_y")
        .agg(
            (F.sum(weight * F.col("level")) / F.sum(weight)).alias("value"),
            F.min("distance_km").alias("nearest_km"),
        )
    )


def gridded_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily readings onto a half-degree grid, for comparison with gridded model output."""
    return compute_cell_means(Tables(spark, data_dir).concentrations(Period.DAILY))


def interpolated_annual_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate yearly PM2.5 site means onto a quarter-degree grid."""
    pm25 = Tables(spark, data_dir).concentrations(Period.DAILY, PM25_FILTER)
    return interpolate_idw_surface(compute_yearly_site_means(pm25))
