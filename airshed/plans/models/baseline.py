"""Baseline concentration of each site, excluding outliers."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.clipping import sigma_clipped_means
from airshed.operators.readings import SERIES
from airshed.periods import Period
from airshed.sources.tables import Tables


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's baseline, using iterative sigma clipping to remove episodes and spikes."""
    return sigma_clipped_means(
        Tables(spark, data_dir).concentrations(Period.HOURLY), SERIES
    )
