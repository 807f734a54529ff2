"""Sessionization of high ozone readings into episodes that extend and merge as readings arrive out of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.catalog import OZONE, Catalog
from airshed.functions.units import Unit
from airshed.functions.values import TOLERANCE
from airshed.operators.conversion import concentrations
from airshed.operators.joins import broadcast_if_small
from airshed.operators.selection import filter_parameters
from airshed.periods import Period
from airshed.scratch import new_scratch_path
from airshed.sinks.tables import KeyedTable
from airshed.sources.tables import Tables
from airshed.streaming.job import StreamOutput, StreamJob, aggregate_with_new_flag

_EPISODE_KEY = ["site_id", "first_start"]


def merge_episode_intervals(intervals: DataFrame, max_gap_hours: int) -> DataFrame:
    """Merge each site's episode intervals that overlap or are at most ``max_gap_hours`` apart."""
    aggregates = (
        F.max("last_start").alias("last_start"),
        F.sum("n_hours").alias("n_hours"),
        F.max("peak_ppb").alias("peak_ppb"),
    )
    site_window = Window.partitionBy("site_id").orderBy("first_start")
    max_prev_end = F.max("last_start").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        # Pre-aggregate to one row per start time, so each site's window partition is bounded by the time range.
        intervals.groupBy(_EPISODE_KEY)
        .agg(*aggregates)
        .withColumn(
            "begins",
            F.col("first_start")
            > max_prev_end + F.make_dt_interval(hours=F.lit(max_gap_hours)),
        )
        .withColumn("episode_no", F.count_if("begins").over(site_window))
        .groupBy("site_id", "episode_no")
        .agg(F.min("first_start").alias("first_start"), *aggregates)
        .drop("episode_no")
    )


def ozone_episodes_job(
    readings: DataFrame,
    catalog: Catalog,
    folder: str,
    threshold_ppb: float = 70,
    max_gap_hours: int = 3,
) -> StreamJob:
    """Build a job that sessionizes each site's high ozone readings into an ``episodes`` table.

    A merged episode replaces the intervals it covers. Spark finalizes session windows once the watermark passes, so
    episodes are kept open in the table instead.
    """
    spark = readings.sparkSession
    ozone = concentrations(filter_parameters(readings, [OZONE]), catalog, Unit.PPB)
    exceedances = ozone.filter(F.col("value") - threshold_ppb > TOLERANCE).select(
        "site_id", "dateon", "value"
    )
    # Any exceedance can raise the peak, but only the first per site and start time counts toward n_hours.
    intervals = aggregate_with_new_flag(
        exceedances, ["site_id", "dateon"], F.max("value").alias("peak_ppb")
    ).selectExpr(
        "site_id",
        "dateon AS first_start",
        "dateon AS last_start",
        "bigint(is_new) AS n_hours",
        "peak_ppb",
    )
    table = KeyedTable(spark, f"{folder}/episodes", intervals.schema, _EPISODE_KEY)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # count() advances the streaming state even on replay, and gives the joins size statistics for the batch.
        updates = batch_df.persist()
        updates.count()
        existing = table.read().join(
            broadcast_if_small(updates.select("site_id").distinct()),
            "site_id",
            "left_semi",
        )
        episodes = merge_episode_intervals(existing.unionByName(updates), max_gap_hours)
        changed = episodes.join(existing, episodes.columns, "left_anti")
        table.merge(
            changed, batch_id, delete=existing.join(episodes, _EPISODE_KEY, "left_anti")
        )
        updates.unpersist()
        table.compact_if_due()

    writer = intervals.writeStream.outputMode("update").foreachBatch(merge_batch)
    return StreamJob(spark, folder, {"episodes": StreamOutput(writer, table.read)})


def stream_ozone_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group streaming high ozone readings into episodes per site, merging two when a late reading closes the gap."""
    tables = Tables(spark, data_dir)
    readings = tables.arriving_readings(Period.HOURLY)
    return ozone_episodes_job(
        readings, tables.catalog(), out_dir or new_scratch_path(spark, "episodes")
    ).catch_up()
