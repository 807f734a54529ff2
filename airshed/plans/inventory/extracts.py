"""Row-level extracts that filter, label or convert readings and metadata without aggregating."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import Catalog
from airshed.functions.times import calendar_parts, format_month_first
from airshed.functions.units import Unit
from airshed.operators.conversion import converted_value, with_factors
from airshed.operators.objectives import parse_objective_records, with_objective
from airshed.operators.readings import MONITOR, with_times
from airshed.operators.selection import filter_region, select_pollutants
from airshed.periods import Period
from airshed.sources.tables import Tables

AIR_TOXICS = {
    "43218": "BUTADIENE",
    "43502": "FORMALDEHYDE",
    "43503": "ACETALDEHYDE",
    "45201": "BENZENE",
}
_REPORTED_COLUMNS = (*MONITOR, "date_local", "measurement AS value", "unit_label")


def convert_to_all_units(
    readings: DataFrame, catalog: Catalog, strict: bool = False
) -> DataFrame:
    """Convert catalogued readings to ug/m3, ppb and ppm. Unconvertible values become null, or raise if ``strict``."""
    units = {"ugm3": Unit.UG_M3, "ppb": Unit.PPB, "ppm": Unit.PPM}
    value_columns = (
        converted_value(unit, strict).alias(name) for name, unit in units.items()
    )
    return with_factors(readings, catalog).select(
        *MONITOR, "date_local", "time_local", "short_unit", *value_columns
    )


def convert_units(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Convert every hourly reading from its reported unit to ug/m3, ppb and ppm."""
    tables = Tables(spark, data_dir)
    return convert_to_all_units(
        tables.readings(Period.HOURLY), tables.catalog(), strict
    )


def county_filter_across_states(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[int | str] = (19, "015", "3", "019"),
    level: str = "County",
) -> DataFrame:
    """Filter daily readings by county code alone, which matches that code in every state."""
    return filter_region(
        Tables(spark, data_dir).readings(Period.DAILY), codes, level
    ).selectExpr(*_REPORTED_COLUMNS)


def filter_states(
    spark: SparkSession, data_dir: str, codes: Sequence[int | str] = (45, "7", "051")
) -> DataFrame:
    """Filter daily readings by state code, ignoring zero padding."""
    return filter_region(
        Tables(spark, data_dir).readings(Period.DAILY), codes
    ).selectExpr(*_REPORTED_COLUMNS)


def filter_parameter(
    spark: SparkSession, data_dir: str, labels: Mapping[str, str] = AIR_TOXICS
) -> DataFrame:
    """Filter daily readings by parameter, adding user-defined labels and short unit names."""
    tables = Tables(spark, data_dir)
    catalog = tables.catalog()
    catalog.require(labels)
    readings = select_pollutants(tables.readings(Period.DAILY), labels)
    return with_factors(readings, catalog).selectExpr(
        "pollutant", *_REPORTED_COLUMNS, "short_unit"
    )


def interval_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's interval in every export format: timestamps, formatted strings and date parts."""
    return with_times(Tables(spark, data_dir).all_readings()).select(
        "time_average",
        *MONITOR,
        "dateon",
        "dateoff",
        *(
            format_month_first(F.col(bound)).alias(f"{bound}_text")
            for bound in ("dateon", "dateoff")
        ),
        *(part.alias(name) for name, part in calendar_parts(F.col("obs_date")).items()),
        "hour",
    )


def scan_monitor_objectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every objective record in the metadata file, with a rejection ``reason`` for invalid records."""
    return parse_objective_records(Tables(spark, data_dir).read("monitor_lines")).drop(
        "line_text"
    )


def attach_monitor_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each monitor's objective to its daily readings without dropping or duplicating rows."""
    tables = Tables(spark, data_dir)
    readings = with_objective(tables.readings(Period.DAILY), tables.objectives())
    return readings.selectExpr(*_REPORTED_COLUMNS, "monitor_objective")
