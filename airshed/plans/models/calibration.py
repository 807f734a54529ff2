"""Calibration of continuous PM2.5 instruments against the filter method."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import PM25_CONTINUOUS, PM25_FILTER
from airshed.functions.values import TOLERANCE
from airshed.operators.joins import join_skewed_lookup
from airshed.operators.series import pivot_parameters
from airshed.periods import Period
from airshed.scratch import materialize
from airshed.sources.tables import Tables


def fit_calibration_lines(
    concentrations: DataFrame,
    candidate: str = PM25_CONTINUOUS,
    reference: str = PM25_FILTER,
    min_pairs: int = 10,
) -> DataFrame:
    """Fit a linear regression of the ``reference`` parameter on the ``candidate`` per state, using paired site-days."""
    pivoted = pivot_parameters(
        concentrations,
        ["state_fips", "site_id", "obs_date"],
        {"x": candidate, "y": reference},
    )
    paired = pivoted.filter("x IS NOT NULL AND y IS NOT NULL").selectExpr(
        "state_fips AS state_code", "x", "y"
    )
    pairs = materialize(paired, "method-pairs")
    coefficients = (
        pairs.groupBy("state_code")
        .agg(
            F.count("*").alias("n_pairs"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.expr("max(x) - min(x) AS span"),
        )
        .filter((F.col("n_pairs") >= min_pairs) & (F.col("span") > TOLERANCE))
    )
    # Compute RMSE in a second pass: deriving it from the regression sums causes catastrophic cancellation on good fits.
    return (
        join_skewed_lookup(pairs, coefficients, ["state_code"])
        .groupBy("state_code", "n_pairs", "slope", "intercept")
        .agg(F.expr("sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse"))
    )


def pm25_method_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration per state that converts continuous readings to their filter-method equivalent."""
    return fit_calibration_lines(Tables(spark, data_dir).concentrations(Period.DAILY))
