"""Evaluate gridded air-quality model output against observations and bias-correct it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import Catalog
from airshed.functions.sphere import has_valid_coordinates
from airshed.functions.values import TOLERANCE, is_finite
from airshed.operators.joins import broadcast_if_small, join_skewed_lookup
from airshed.operators.readings import POSITION, SERIES
from airshed.periods import Period
from airshed.scratch import materialize
from airshed.sources.tables import Tables

CELLS_PER_DEGREE = 2
_CELL_DAY_KEY = ["parameter_code", "obs_date", "cell_x", "cell_y"]


def model_cells(model_output: DataFrame, catalog: Catalog) -> DataFrame:
    """Average all runs' finite, non-negative values into a ``model_value`` per catalogued parameter, date and cell."""
    valid_output = model_output.filter(
        is_finite(F.col("value")) & (F.col("value") >= 0)
    )
    catalogued = valid_output.join(
        broadcast_if_small(catalog.pollutants), "parameter_code", "left_semi"
    )
    return catalogued.groupBy(_CELL_DAY_KEY).agg(F.avg("value").alias("model_value"))


def compute_observed_daily_means(concentrations: DataFrame) -> DataFrame:
    """Compute each site's ``observed`` daily mean and assign it to the grid cell of that day's maximum position.

    Rows without valid coordinates are dropped.
    """
    per_longitude = (
        concentrations.filter(has_valid_coordinates())
        .groupBy(*SERIES, "obs_date", "longitude")
        .agg(
            F.max("latitude").alias("latitude"),
            F.sum("value").alias("total"),
            F.count("*").alias("n_rows"),
        )
    )
    position = F.max(F.struct(*POSITION))
    return per_longitude.groupBy(*SERIES, "obs_date").agg(
        F.expr("sum(total) / sum(n_rows) AS observed"),
        F.floor(position.longitude * CELLS_PER_DEGREE).cast("int").alias("cell_x"),
        F.floor(position.latitude * CELLS_PER_DEGREE).cast("int").alias("cell_y"),
    )


def evaluate_model(days: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute model bias, error and correlation per parameter and site, over the days that have a model value."""
    model = F.col("model_value")
    observed = F.when(model.isNotNull(), F.col("observed"))
    mean_obs = F.avg(observed)
    bias = F.avg(model - observed)
    error = F.avg(F.abs(model - observed))
    correlation = F.try_divide(
        F.covar_pop(observed, model), F.stddev_pop(observed) * F.stddev_pop(model)
    )
    return (
        join_skewed_lookup(days, cells, _CELL_DAY_KEY, "left")
        .groupBy("parameter_code", "site_id")
        .agg(
            F.count("*").alias("n_days"),
            F.count(model).alias("n_pairs"),
            mean_obs.alias("mean_obs"),
            F.avg(model).alias("mean_model"),
            bias.alias("mean_bias"),
            error.alias("mean_error"),
            F.sqrt(F.avg((model - observed) * (model - observed))).alias("rmse"),
            F.when(mean_obs > TOLERANCE, bias / mean_obs).alias("normalized_bias"),
            F.when(mean_obs > TOLERANCE, error / mean_obs).alias("normalized_error"),
            F.when(_has_variation(observed) & _has_variation(model), correlation).alias(
                "correlation"
            ),
        )
    )


def fuse_model_with_observations(
    days: DataFrame, cells: DataFrame, radius_cells: int = 4
) -> DataFrame:
    """Add to each model cell the mean residual of that day's sites within the radius, weighted by 1 / (1 + d^2).

    Sites are aggregated per cell before exploding to nearby cells, so the fan-out does not grow with site density.
    """
    cells = materialize(cells, "model-cells")
    observed_cells = days.groupBy(_CELL_DAY_KEY).agg(
        F.count("*").alias("n"), F.avg("observed").alias("observed")
    )
    offsets = f"explode(sequence({-radius_cells}, {radius_cells}))"
    corrections = (
        observed_cells.join(cells, _CELL_DAY_KEY)
        .selectExpr("*", f"{offsets} AS dx")
        .selectExpr("*", f"{offsets} AS dy")
        .filter(f"dx * dx + dy * dy <= {radius_cells**2}")
        .withColumn("weight", F.expr("n / (1 + dx * dx + dy * dy)"))
        .groupBy(
            "parameter_code",
            "obs_date",
            F.expr("cell_x + dx AS cell_x"),
            F.expr("cell_y + dy AS cell_y"),
        )
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(weight * (observed - model_value)) / sum(weight) AS residual"),
        )
    )
    return cells.join(corrections, _CELL_DAY_KEY, "left").selectExpr(
        *cells.columns,
        "coalesce(n, 0) AS n_sites",
        "greatest(model_value + coalesce(residual, 0), 0) AS fused_value",
    )


def model_evaluation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily site means to gridded model output and report bias, error and correlation per site."""
    return evaluate_model(*_load_inputs(Tables(spark, data_dir)))


def model_observation_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily maps by correcting gridded model output with nearby measurements from the same day."""
    return fuse_model_with_observations(*_load_inputs(Tables(spark, data_dir)))


def _load_inputs(tables: Tables) -> tuple[DataFrame, DataFrame]:
    daily_means = compute_observed_daily_means(tables.concentrations(Period.DAILY))
    return daily_means, model_cells(tables.read("model_output"), tables.catalog())


def _has_variation(values: Column) -> Column:
    return F.max(values) - F.min(values) > TOLERANCE
