"""Streaming alerts for collocated instruments that disagree. Later rows can update or retract an alert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.catalog import Catalog
from airshed.functions.times import date_in
from airshed.functions.values import TOLERANCE
from airshed.operators.conversion import concentrations
from airshed.operators.readings import SERIES
from airshed.periods import Period
from airshed.scratch import new_scratch_path
from airshed.sinks.tables import KeyedTable
from airshed.sources.tables import Tables
from airshed.streaming.job import StreamOutput, StreamJob

_ALERT_KEY = [*SERIES, "dateon"]
# Files are sorted by date first, so that each batch can skip files for other dates.
_INSTRUMENT_KEY = ["obs_date", *_ALERT_KEY, "poc"]
_ALERT_KEY_SCHEMA = "site_id string, parameter_code string, dateon timestamp_ntz"
_SUMS_SCHEMA = f"obs_date date, {_ALERT_KEY_SCHEMA}, poc int, total double, n bigint"
_ALERTS_SCHEMA = (
    f"{_ALERT_KEY_SCHEMA}, n_instruments bigint, low_value double, high_value double"
)


def compare_instruments(sums: DataFrame, relative_spread: float) -> DataFrame:
    """Compare instrument means for each site, parameter and start time that has multiple instruments.

    ``disagree`` is true when the range of the means exceeds ``relative_spread`` times the magnitude of the highest.
    """
    mean = F.expr("total / n")
    return (
        sums.groupBy(_ALERT_KEY)
        .agg(
            F.count("*").alias("n_instruments"),
            F.min(mean).alias("low_value"),
            F.max(mean).alias("high_value"),
        )
        .withColumn(
            "disagree",
            F.expr("high_value - low_value")
            > relative_spread * F.abs("high_value") + TOLERANCE,
        )
        .filter("n_instruments > 1")
    )


def collocated_alerts_job(
    readings: DataFrame, catalog: Catalog, folder: str, relative_spread: float = 0.2
) -> StreamJob:
    """Build a job that re-evaluates ``alerts`` for each site, parameter and start time in a micro-batch.

    Structured Streaming can't chain updating aggregations, so the running sum and count per instrument and start time
    are kept in a state table. Each batch looks up only its own dates there and never rereads earlier batches' input.
    """
    spark = readings.sparkSession
    increments = concentrations(readings, catalog).selectExpr(
        *_INSTRUMENT_KEY, "value AS total", "1L AS n"
    )
    sums = KeyedTable(
        spark,
        f"{folder}/instrument_sums",
        StructType.fromDDL(_SUMS_SCHEMA),
        _INSTRUMENT_KEY,
    )
    alerts = KeyedTable(
        spark, f"{folder}/alerts", StructType.fromDDL(_ALERTS_SCHEMA), _ALERT_KEY
    )

    def update_alerts(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            (dates,) = batch.select(F.collect_set("obs_date")).first()
            batch_keys = batch.select(_ALERT_KEY).distinct()
            batch = batch.unionByName(
                sums.read()
                .filter(date_in("obs_date", dates))
                .join(batch_keys, _ALERT_KEY, "left_semi")
            )
        totals = batch.groupBy(_INSTRUMENT_KEY).agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")
        )
        sums.merge(totals.sortWithinPartitions("obs_date"), batch_id)
        # The committed change includes every instrument for the batch's keys, and is identical on replay.
        comparisons = compare_instruments(sums.change(batch_id), relative_spread)
        alerts.merge(
            comparisons.withColumn("is_deleted", ~F.col("disagree")).drop("disagree"),
            batch_id,
        )
        for table in (sums, alerts):
            table.compact_if_due()

    return StreamJob(
        spark,
        folder,
        {
            "alerts": StreamOutput(
                increments.writeStream.foreachBatch(update_alerts), alerts.read
            )
        },
    )


def stream_collocated_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a site's instruments disagree on an hourly value, and retract it if later rows resolve it."""
    tables = Tables(spark, data_dir)
    readings = tables.arriving_readings(Period.HOURLY)
    return collocated_alerts_job(
        readings, tables.catalog(), out_dir or new_scratch_path(spark, "alerts")
    ).catch_up()
