"""Small tables that hold the current state of the monitoring network."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import Catalog
from airshed.operators.conversion import concentrations
from airshed.operators.readings import MONITOR, POSITION
from airshed.operators.sites import select_site_positions
from airshed.periods import Period
from airshed.scratch import new_scratch_path
from airshed.sources.tables import Tables
from airshed.streaming.job import StreamJob, build_upsert_output


def latest_reading_job(readings: DataFrame, catalog: Catalog, folder: str) -> StreamJob:
    """Build a job that upserts each monitor's latest reading, in ug/m3, into ``board``.

    A late-arriving row with an earlier start time never overwrites a more recent reading.
    """
    latest = (
        concentrations(readings, catalog)
        .groupBy(*MONITOR)
        .agg(F.max(F.struct("dateon", "received_at", "value")).alias("latest"))
        .select(*MONITOR, "latest.dateon", "latest.value", "latest.received_at")
    )
    return StreamJob(
        readings.sparkSession,
        folder,
        {"board": build_upsert_output(latest, f"{folder}/board", MONITOR)},
    )


def site_registry_job(readings: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains a ``registry`` of all sites and positions. ``is_chosen`` is computed on read."""
    key = ["site_id", *POSITION]
    position_stats = (
        readings.dropna(subset=key)
        .groupBy(key)
        .agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.count("*").alias("n_rows"),
        )
    )
    output = build_upsert_output(position_stats, f"{folder}/registry", key)

    def read_registry() -> DataFrame:
        positions = output.read()
        chosen_positions = select_site_positions(positions).withColumn(
            "is_chosen", F.lit(True)
        )
        return positions.join(chosen_positions, key, "left").fillna(
            {"is_chosen": False}
        )

    return StreamJob(
        readings.sparkSession, folder, {"registry": replace(output, read=read_registry)}
    )


def stream_latest_reading(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each monitor's latest concentration as readings arrive out of order."""
    tables = Tables(spark, data_dir)
    readings = tables.arriving_readings(Period.HOURLY)
    return latest_reading_job(
        readings, tables.catalog(), out_dir or new_scratch_path(spark, "board")
    ).catch_up()


def stream_site_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the site registry from the hourly and daily feeds, picking up new and relocated sites."""
    tables = Tables(spark, data_dir)
    readings = tables.arriving_readings(Period.HOURLY).unionByName(
        tables.arriving_readings(Period.DAILY)
    )
    return site_registry_job(
        readings, out_dir or new_scratch_path(spark, "registry")
    ).catch_up()
