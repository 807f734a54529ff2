"""Aggregate concentrations to one value per site and hour or day.

Regardless of how many instruments or duplicates a site has, an aggregated series has at most 8,784 rows per year.
Downstream steps can therefore safely process each series in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.readings import SERIES

# By convention, a day is complete when at least 75% of its hours have a measurement.
COMPLETE_DAY_HOURS = 18


def hourly_site_means(concentrations: DataFrame) -> DataFrame:
    """Compute the mean ``value`` per site, parameter and clock hour (``hour_no``)."""
    return concentrations.groupBy(*SERIES, "hour_no").agg(F.avg("value").alias("value"))


def site_days(concentrations: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the mean ``value`` per site, parameter, ``obs_date`` and any ``extra_keys``."""
    return concentrations.groupBy(*extra_keys, *SERIES, "obs_date").agg(
        F.avg("value").alias("value")
    )


def pivot_parameters(
    concentrations: DataFrame, keys: list[str], codes_by_name: dict[str, str]
) -> DataFrame:
    """Pivot to one row per ``keys``, with a mean column for each parameter in ``codes_by_name`` (null if absent)."""
    code_col = F.col("parameter_code")
    means = (
        F.avg(F.when(code_col == code, F.col("value"))).alias(name)
        for name, code in codes_by_name.items()
    )
    return (
        concentrations.filter(code_col.isin(*codes_by_name.values()))
        .groupBy(keys)
        .agg(*means)
    )


def three_year_mean(metric_col: str) -> Column:
    """Return the trailing three-year mean of a site's annual ``metric_col``, or null if any year is missing."""
    window = Window.partitionBy("site_id").orderBy("year").rangeBetween(-2, 0)
    return F.when(F.count(metric_col).over(window) == 3, F.avg(metric_col).over(window))
