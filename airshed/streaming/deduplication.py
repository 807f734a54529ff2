"""Streaming deduplication of readings."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.joins import join_salted
from airshed.operators.readings import MONITOR, filter_invalid_times, with_times
from airshed.periods import Period
from airshed.scratch import materialize, new_scratch_path
from airshed.session import use_default_settings
from airshed.sinks.tables import AppendTable
from airshed.sources.tables import Tables
from airshed.streaming.job import (
    StreamOutput,
    StreamJob,
    build_append_output,
    build_batch_writer,
    aggregate_with_new_flag,
)
from airshed.tasks import limit_task_size

# An executor may host hundreds of state stores, so they share one memory budget and flush memtables after each batch.
_ROCKSDB_MEMORY_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}


def distinct_readings_job(
    readings: DataFrame, objectives: DataFrame, folder: str
) -> StreamJob:
    """Build a job that writes deduplicated ``readings`` with their monitor objective, plus a ``quarantine`` table.

    Duplicates are dropped no matter how late they arrive. Corrections have a different value or unit and are kept.
    """
    spark = readings.sparkSession
    parsed = with_times(readings).selectExpr(
        *MONITOR, "dateon", "measurement AS value", "unit_label"
    )
    deduplicated = (
        aggregate_with_new_flag(parsed, parsed.columns).filter("is_new").drop("is_new")
    )
    objectives = materialize(
        objectives.select(*MONITOR, "monitor_objective"), "objectives"
    )
    table = AppendTable(
        spark,
        f"{folder}/readings",
        f"{deduplicated.schema.toDDL()}, monitor_objective string",
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return table.append(
            join_salted(batch_df, objectives, MONITOR, "left"), batch_id
        )

    outputs = {
        "readings": StreamOutput(
            build_batch_writer(deduplicated, append_batch).outputMode("update"),
            table.read,
        ),
        "quarantine": build_append_output(
            filter_invalid_times(readings), f"{folder}/quarantine"
        ),
    }
    return StreamJob(spark, folder, outputs)


def stream_deduplicate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop duplicate and re-sent readings from the stream and add each monitor's objective.

    The number of state partitions is based on the input size at the first run and stays fixed in later runs.
    """
    tables = Tables(spark, data_dir)
    readings = tables.arriving_readings(Period.HOURLY)
    with limit_task_size(tables.readings(Period.HOURLY)), use_default_settings(
        spark, _ROCKSDB_MEMORY_SETTINGS
    ):
        return distinct_readings_job(
            readings,
            tables.objectives(),
            out_dir or new_scratch_path(spark, "distinct"),
        ).catch_up()
