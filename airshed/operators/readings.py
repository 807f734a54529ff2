"""The common schema for hourly and daily observations, used by all downstream steps."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions import codes, times
from airshed.functions.values import nan_to_null
from airshed.periods import Period

SERIES = ("site_id", "parameter_code")
MONITOR = (*SERIES, "poc")
POSITION = ("longitude", "latitude")


def to_readings(observations: DataFrame, period: Period | str) -> DataFrame:
    """Normalize hourly or daily observations to the readings schema without dropping rows.

    Readings have ``time_average`` (the period), ``site_id``, zero-padded ``state_fips`` and ``county_fips``,
    ``measurement`` and ``valid_time``. Daily readings start at 00:00, and NaN is converted to null.
    """
    return observations.withColumns(_reading_columns(Period(period))).drop(
        *(member.measure for member in Period)
    )


def with_times(readings: DataFrame) -> DataFrame:
    """Filter to readings with a valid timestamp and parse it.

    Adds the interval (``dateon``, ``dateoff``), ``obs_date``, the ``hour`` of the day and ``hour_no``.
    """
    return readings.filter("valid_time").withColumns(_time_columns())


def filter_invalid_times(readings: DataFrame) -> DataFrame:
    """Return the readings that ``with_times`` drops, in the quarantine schema."""
    quarantine_cols = (
        *MONITOR,
        "date_local",
        "time_local",
        "measurement",
        "unit_label",
        "received_at",
    )
    return readings.filter("NOT valid_time").select(
        *quarantine_cols, F.lit("invalid_time").alias("reason")
    )


# Cached because every job needs these expressions and building them takes many JVM calls.
@cache
def _reading_columns(period: Period) -> dict[str, Column]:
    state = F.col("state_code")
    county = F.col("county_code")
    time = F.col("time_local") if period is Period.HOURLY else F.lit("00:00")
    return {
        "time_average": F.lit(period),
        "site_id": codes.site_id(state, county, F.col("site_num")),
        "state_fips": codes.zero_pad(state, codes.STATE_WIDTH),
        "county_fips": codes.zero_pad(county, codes.COUNTY_WIDTH),
        "longitude": nan_to_null(F.col("longitude")),
        "latitude": nan_to_null(F.col("latitude")),
        "measurement": nan_to_null(F.col(period.measure)),
        "time_local": time,
        "valid_time": times.is_valid_start(F.col("date_local"), time),
    }


@cache
def _time_columns() -> dict[str, Column]:
    start = times.parse_start_timestamp(F.col("date_local"), F.col("time_local"))
    date = F.col("date_local").try_cast("date")
    hour = F.substring("time_local", 1, 2).try_cast("int")
    return {
        "dateon": start,
        "dateoff": times.interval_end(start, F.col("time_average")),
        "obs_date": date,
        "hour": hour,
        "hour_no": times.hour_number(date, hour),
    }
