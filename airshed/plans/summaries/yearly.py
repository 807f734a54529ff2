"""Multi-year trends and comparisons by monitoring objective."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.joins import broadcast_if_small
from airshed.operators.large_groups import apply_by_group_size, distributed_medians
from airshed.operators.readings import MONITOR, SERIES
from airshed.periods import Period
from airshed.scratch import materialize
from airshed.sources.tables import Tables


def summarize_by_objective(
    concentrations: DataFrame, objectives: DataFrame
) -> DataFrame:
    """Aggregate yearly monitor means by parameter, year and objective. The objective may be null."""
    monitor_years = (
        concentrations.groupBy(*MONITOR, F.year("obs_date").alias("year"))
        .agg(F.avg("value").alias("value"))
        .join(broadcast_if_small(objectives), list(MONITOR), "left")
        # Null join keys never match, so use the empty string as a sentinel. No real objective is empty.
        .selectExpr(
            "parameter_code",
            "year",
            "coalesce(monitor_objective, '') AS monitor_objective",
            "value",
        )
    )
    keys = ["parameter_code", "year", "monitor_objective"]
    value = F.col("value")
    agg_exprs = (
        F.count("*").alias("n_monitors"),
        F.avg(value).alias("mean_value"),
        F.max(value).alias("max_value"),
    )

    def aggregate_small_groups(df: DataFrame) -> DataFrame:
        return df.groupBy(keys).agg(*agg_exprs, F.median(value).alias("median_value"))

    def aggregate_large_groups(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(keys)
            .agg(*agg_exprs)
            .join(distributed_medians(df, keys, value, "median_value"), keys)
        )

    return (
        apply_by_group_size(
            materialize(monitor_years, "monitor-years"),
            keys,
            aggregate_small_groups,
            aggregate_large_groups,
        )
        .withColumn("monitor_objective", F.nullif("monitor_objective", F.lit("")))
        .select(*keys, "n_monitors", "mean_value", "median_value", "max_value")
    )


def compute_seasonal_slopes(concentrations: DataFrame) -> DataFrame:
    """Compute each series' seasonal Kendall slope: the median change per year between matching calendar months.

    Year pairs are generated from one array per series and calendar month, which has one element per year.
    """
    by_month = concentrations.groupBy(
        *SERIES, F.month("obs_date").alias("month"), F.year("obs_date").alias("year")
    )
    return (
        by_month.agg(F.avg("value").alias("mean"))
        .repartition(*SERIES)
        .groupBy(*SERIES, "month")
        .agg(F.sort_array(F.collect_list(F.struct("year", "mean"))).alias("years"))
        .selectExpr(*SERIES, "years", "posexplode(years) AS (place, later)")
        .selectExpr(*SERIES, "later", "explode(slice(years, 1, place)) AS earlier")
        .groupBy(*SERIES)
        .agg(
            F.count("*").alias("n_pairs"),
            F.expr(
                "median((later.mean - earlier.mean) / (later.year - earlier.year)) AS slope_per_year"
            ),
        )
    )


def objective_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly concentrations across monitoring objectives, such as background and near-source."""
    tables = Tables(spark, data_dir)
    return summarize_by_objective(
        tables.concentrations(Period.DAILY), tables.objectives()
    )


def site_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's annual trend with a method robust to seasonality and outliers."""
    return compute_seasonal_slopes(Tables(spark, data_dir).concentrations(Period.DAILY))
