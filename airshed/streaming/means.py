"""Streaming means, updated incrementally as readings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import Catalog
from airshed.functions.times import interval_end
from airshed.operators.conversion import (
    filter_accepted,
    concentrations,
    convert,
    filter_rejected,
)
from airshed.operators.readings import MONITOR
from airshed.periods import Period
from airshed.scratch import new_scratch_path
from airshed.sources.tables import Tables
from airshed.streaming.job import StreamJob, build_append_output, build_upsert_output


def site_means_job(readings: DataFrame, catalog: Catalog, folder: str) -> StreamJob:
    """Build a job that writes hourly EXT ``means`` in ug/m3 and a ``quarantine`` table. Late data is never dropped."""
    converted = convert(readings, catalog)
    key = ("parameter_code", "site_id", "dateon")
    means = (
        filter_accepted(converted)
        .groupBy(*key)
        .agg(
            interval_end(F.col("dateon"), F.lit(Period.HOURLY)).alias("dateoff"),
            F.avg("value").alias("value"),
            F.count("value").alias("n_values"),
        )
    )
    outputs = {
        "means": build_upsert_output(means, f"{folder}/means", key),
        "quarantine": build_append_output(
            filter_rejected(converted), f"{folder}/quarantine"
        ),
    }
    return StreamJob(readings.sparkSession, folder, outputs)


def state_days_job(
    readings: DataFrame, catalog: Catalog, folder: str, cutoff_hours: int = 48
) -> StreamJob:
    """Build a job that writes daily per-state statistics to ``figures`` and late arrivals to ``late_rows``.

    A row is late if its ``received_at`` is more than ``cutoff_hours`` after the start of its observation date. A null
    ``received_at`` counts as on time. A watermark would make lateness depend on batch boundaries, so a replay could
    publish different results.
    """
    cutoff = F.col("obs_date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.lit(cutoff_hours)
    )
    is_late = F.col("is_late")
    flagged = concentrations(readings, catalog).withColumns(
        {
            "state_code": F.col("state_fips"),
            "is_late": (F.col("received_at") > cutoff).eqNullSafe(True),
        }
    )
    key = ("state_code", "parameter_code", "obs_date")
    on_time_value = F.when(~is_late, F.col("value"))
    daily_stats = flagged.groupBy(*key).agg(
        F.count(on_time_value).alias("n_on_time"),
        F.count_if(is_late).alias("n_late"),
        F.avg(on_time_value).alias("mean_value"),
        F.max(on_time_value).alias("max_value"),
    )
    late_rows = flagged.filter(is_late).select(
        *MONITOR, "dateon", "value", "received_at"
    )
    outputs = {
        "figures": build_upsert_output(daily_stats, f"{folder}/figures", key),
        "late_rows": build_append_output(late_rows, f"{folder}/late_rows"),
    }
    return StreamJob(readings.sparkSession, folder, outputs)


def stream_ext_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly EXT site means from a stream of readings, updating them when late rows arrive."""
    tables = Tables(spark, data_dir)
    readings = tables.arriving_readings(Period.HOURLY)
    return site_means_job(
        readings, tables.catalog(), out_dir or new_scratch_path(spark, "site-means")
    ).catch_up()


def stream_daily_windows_late_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish daily per-state means with a cutoff one day after the date ends. Late rows go to a separate table."""
    tables = Tables(spark, data_dir)
    readings = tables.arriving_readings(Period.HOURLY)
    return state_days_job(
        readings, tables.catalog(), out_dir or new_scratch_path(spark, "state-days")
    ).catch_up()
