"""A table of the latest reading per monitor and start time, with corrections applied as upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.times import date_in
from airshed.operators.readings import MONITOR, filter_invalid_times, with_times
from airshed.periods import Period
from airshed.scratch import new_scratch_path
from airshed.session import run_concurrently
from airshed.sinks.tables import AppendTable, PartitionedTable
from airshed.sources.tables import Tables

_READING_KEY = (*MONITOR, "dateon")
# Keep the most recently received row. Value and unit are tie-breakers that make the result independent of merge order.
_PRECEDENCE_COLUMNS = ("received_at", "value", "unit_label")
_MONITOR_SCHEMA = "site_id string, parameter_code string, poc int"
_READINGS_SCHEMA = f"""
    {_MONITOR_SCHEMA}, dateon timestamp_ntz, value double, unit_label string, received_at timestamp_ntz,
    month_start date"""
_UNDATED_SCHEMA = f"""
    {_MONITOR_SCHEMA}, date_local string, time_local string, measurement double, unit_label string,
    received_at timestamp_ntz, reason string"""


class CurrentReadings:
    """Latest readings, partitioned by month so that a merge reads and rewrites only the affected partitions."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = PartitionedTable(
            spark, f"{folder}/readings", _READINGS_SCHEMA, "month_start"
        )
        self._quarantine = AppendTable(spark, f"{folder}/quarantine", _UNDATED_SCHEMA)

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of readings and quarantine those with invalid times. The upsert is idempotent."""
        invalid_readings = filter_invalid_times(batch).hint("rebalance")
        run_concurrently(
            self._spark,
            lambda: self._merge_dated(batch),
            lambda: self._quarantine.append(invalid_readings),
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("month_start")

    def quarantined(self) -> DataFrame:
        """Return the distinct readings quarantined for an invalid time."""
        return self._quarantine.read().distinct()

    def _merge_dated(self, batch: DataFrame) -> None:
        month = F.trunc(F.col("date_local").try_cast("date"), "month")
        incoming = with_times(batch).withColumns(
            {"value": F.col("measurement"), "month_start": month}
        )
        affected_months = [
            row.month_start
            for row in incoming.select("month_start").distinct().collect()
        ]
        existing = self._table.read().filter(date_in("month_start", affected_months))
        latest = (
            existing.unionByName(incoming.select(existing.columns))
            .groupBy("month_start", *_READING_KEY)
            .agg(F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("winner"))
        )
        self._table.replace_partitions(
            latest.select("month_start", *_READING_KEY, "winner.*")
        )


def reading_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff_date: str = "2011-07-15",
) -> DataFrame:
    """Build the table from readings received before ``cutoff_date``, then upsert the rest.

    Rows with a null ``received_at`` go in the second batch and rank lowest for their monitor and start time.
    """
    readings = Tables(spark, data_dir).readings(Period.HOURLY)
    is_before_cutoff = (
        F.col("received_at") < F.lit(cutoff_date).cast("timestamp_ntz")
    ).eqNullSafe(True)
    table = CurrentReadings(
        spark, out_dir or new_scratch_path(spark, "current-readings")
    )
    table.merge(readings.filter(is_before_cutoff))
    table.merge(readings.filter(~is_before_cutoff))
    return table.read()
