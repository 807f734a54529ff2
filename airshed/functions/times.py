"""Expressions for local wall-clock times. None of them depends on the session time zone."""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.periods import Period


def parse_start_timestamp(date: Column, time: Column) -> Column:
    """Parse date and time strings that pass ``is_valid_start`` into a timestamp."""
    return F.concat(date, F.lit("T"), time, F.lit(":00")).try_cast("timestamp_ntz")


def is_valid_start(date: Column, time: Column) -> Column:
    """Check that the strings are a valid date and time in strict ``yyyy-MM-dd`` and ``HH:mm`` format; false for null.

    A plain cast accepts signs, spaces and single digits. Checking the lengths and the first separator positions
    rejects those at half the cost of a regular expression.
    """
    has_date_format = (F.octet_length(date) == 10) & (F.instr(date, "-") == 5)
    has_time_format = (F.octet_length(time) == 5) & (F.instr(time, ":") == 3)
    is_valid_timestamp = parse_start_timestamp(date, time) >= F.expr(
        "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    )
    return (has_date_format & has_time_format & is_valid_timestamp).eqNullSafe(True)


def extract_year(date: Column) -> Column:
    """Extract the year from a leniently parsed date string; null if it can't be parsed."""
    return F.year(date.try_cast("date"))


def interval_end(start: Column, period: Column) -> Column:
    """Return the last minute that a reading covers: its start plus 59 minutes, or plus 23:59 for a daily reading."""
    daily_offset = F.expr("INTERVAL '23:59' HOUR TO MINUTE")
    hourly_offset = F.expr("INTERVAL '0:59' HOUR TO MINUTE")
    return start + F.when(period == Period.DAILY, daily_offset).otherwise(hourly_offset)


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return year, month and day columns for ``withColumns``."""
    return {"year": F.year(date), "month": F.month(date), "day": F.day(date)}


def format_month_first(timestamp: Column) -> Column:
    """Format as ``MM/dd/yyyy HH:mm``. ``date_format`` would shift times in the session time zone's DST gaps."""
    iso = timestamp.cast("string")
    month_first = F.concat_ws("/", iso.substr(6, 2), iso.substr(9, 2), iso.substr(1, 4))
    return F.concat(month_first, iso.substr(11, 6))


def hour_number(date: Column, hour: Column | int) -> Column:
    """Return wall-clock hours since the Unix epoch, so that times can be sorted and subtracted as integers."""
    return F.unix_date(date) * 24 + hour


def hour_date(epoch_hour: Column) -> Column:
    """Return the date of an ``hour_number``."""
    return F.date_from_unix_date(F.floor(epoch_hour / 24).cast("int"))


def hour_of_day(epoch_hour: Column) -> Column:
    """Return the hour of day (0 to 23) of an ``hour_number``."""
    return F.pmod(epoch_hour, F.lit(24))


def hour_start(epoch_hour: Column) -> Column:
    """Return the start timestamp of an ``hour_number``."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + epoch_hour.cast(
        "interval hour"
    )


def date_in(date_column: str, dates: Iterable[datetime.date]) -> Column:
    """Build a SQL ``IN`` predicate. The equivalent ``isin`` takes seconds to build for a few years of dates."""
    literals = ", ".join(f"DATE '{date.isoformat()}'" for date in dates)
    return F.expr(f"{date_column} IN ({literals})") if literals else F.lit(False)
