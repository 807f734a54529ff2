"""Convert readings from their source units to a common unit."""

from collections.abc import Iterable
from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.catalog import Catalog
from airshed.functions.units import Unit, convert_concentration, conversion_error
from airshed.operators.joins import broadcast_if_small
from airshed.operators.readings import MONITOR, POSITION, with_times
from airshed.operators.selection import filter_parameters

# Columns retained for quarantined readings, so that they can be traced to their source and fixed.
_DIAGNOSTIC_COLUMNS = (
    "time_average",
    *MONITOR,
    *POSITION,
    "date_local",
    "time_local",
    "measurement",
    "unit_label",
)
_MAX_UNITS_IN_ERROR = 20


def with_factors(
    readings: DataFrame, catalog: Catalog, keep_all: bool = False
) -> DataFrame:
    """Join readings to the catalog, dropping uncatalogued parameters unless ``keep_all`` is set.

    For unknown units, ``short_unit`` falls back to ``unit_label``.
    """
    return (
        readings.join(
            broadcast_if_small(catalog.pollutants),
            "parameter_code",
            "left" if keep_all else "inner",
        )
        .join(broadcast_if_small(catalog.units), "unit_label", "left")
        .withColumn("short_unit", F.coalesce("short_unit", "unit_label"))
    )


def convert(
    readings: DataFrame,
    catalog: Catalog,
    target_unit: Unit | str | Column = Unit.UG_M3,
    *,
    strict: bool = False,
    legacy: bool = False,
    keep_all: bool = False,
) -> DataFrame:
    """Add ``value``, ``unit`` and ``unit_problem``, dropping uncatalogued parameters unless ``keep_all`` is set.

    ``target_unit`` is a fixed unit or a column of per-row units. An unconvertible reading gets a null value or, with
    ``strict``, fails the job that evaluates its value. ``legacy`` reproduces a bug in earlier exports, which
    relabelled ng/m3 without converting it.
    """
    if isinstance(target_unit, Column):
        columns = _conversion_columns(target_unit, strict, legacy)
    else:
        columns = _fixed_conversion_columns(Unit(target_unit), strict, legacy)
    return with_factors(readings, catalog, keep_all).withColumns(columns)


def converted_value(target_unit: Unit | str, strict: bool = False) -> Column:
    """Return the ``value`` expression from ``convert``, for use on the output of ``with_factors``."""
    return _fixed_conversion_columns(Unit(target_unit), strict, False)["value"]


def filter_accepted(converted: DataFrame) -> DataFrame:
    """Return the converted readings that are valid for export, with parsed times. ``value`` may still be null."""
    return with_times(converted.filter(F.col("unit_problem").isNull()))


def filter_rejected(converted: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the readings that ``filter_accepted`` drops, with a rejection ``reason`` and any ``extra_columns``."""
    reason = F.when(~F.col("valid_time"), "invalid_time").otherwise(
        F.col("unit_problem")
    )
    columns = dict.fromkeys((*extra_columns, *_DIAGNOSTIC_COLUMNS))
    return converted.select(*columns, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def screen_readings(
    readings: DataFrame,
    catalog: Catalog,
    target_unit: Unit | str | Column,
    legacy: bool = False,
    **if_accepted: Column,
) -> DataFrame:
    """Convert and validate readings, keeping a row for every reading, catalogued or not.

    ``filter_rejected`` returns the same rows from this output as from that of ``convert``. Diagnostic columns are
    nulled on all other rows, so they are cheap to count in the same pass. The ``if_accepted`` columns are computed
    before that step, and are null for readings that ``filter_accepted`` drops.
    """
    flagged_catalog = replace(
        catalog, pollutants=catalog.pollutants.withColumn("is_catalogued", F.lit(True))
    )
    converted = convert(
        readings, flagged_catalog, target_unit, legacy=legacy, keep_all=True
    )
    is_accepted = F.col("valid_time") & F.isnull("unit_problem")
    return (
        converted.withColumns(
            _null_unless(F.col("is_catalogued"), ("valid_time", "unit_problem"))
        )
        .withColumns(
            {name: F.when(is_accepted, column) for name, column in if_accepted.items()}
        )
        .withColumns(_null_unless(~is_accepted, _DIAGNOSTIC_COLUMNS))
    )


def concentrations(
    readings: DataFrame, catalog: Catalog, target_unit: Unit | str = Unit.UG_M3
) -> DataFrame:
    """Return the readings usable for statistics: those with a valid time and a ``value`` in ``target_unit``."""
    return with_times(
        convert(readings, catalog, target_unit).filter(F.col("value").isNotNull())
    )


def filter_unknown_units(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Return readings of catalogued parameters whose unit label has no exact match in the catalog."""
    catalogued = readings.join(
        broadcast_if_small(catalog.pollutants), "parameter_code", "left_semi"
    )
    return catalogued.join(broadcast_if_small(catalog.units), "unit_label", "left_anti")


def require_known_units(
    readings: DataFrame, catalog: Catalog, parameters: Iterable[str]
) -> None:
    """Fail fast, listing the offending labels, if any reading of the given ``parameters`` has an unknown unit."""
    labels = filter_unknown_units(
        filter_parameters(readings, parameters), catalog
    ).select("unit_label")
    if unknown := labels.distinct().orderBy("unit_label").take(_MAX_UNITS_IN_ERROR):
        raise ValueError(f"Unknown units: {[row.unit_label for row in unknown]}")


def _null_unless(condition: Column, columns: Iterable[str]) -> dict[str, Column]:
    return {name: F.when(condition, F.col(name)) for name in columns}


def _conversion_columns(
    target: Column, strict: bool, legacy: bool
) -> dict[str, Column]:
    value = convert_concentration(F.col("measurement"), target)
    error = conversion_error(target)
    if legacy:
        is_relabelled = F.col("basis").isNotNull() & (F.col("short_unit") == "ng/m3")
        value = F.when(is_relabelled, F.col("measurement")).otherwise(value)
        error = F.when(~is_relabelled, error)
    if strict:
        message = F.format_string(
            "Cannot convert parameter %s from '%s' to %s: %s",
            "parameter_code",
            "unit_label",
            target,
            error,
        )
        value = F.when(error.isNull(), value).otherwise(F.raise_error(message))
    return {"value": value, "unit": target, "unit_problem": error}


@cache
def _fixed_conversion_columns(
    target: Unit, strict: bool, legacy: bool
) -> dict[str, Column]:
    return _conversion_columns(F.lit(target), strict, legacy)
