"""Audit which readings are dropped from exports and why."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import Catalog
from airshed.functions.units import Unit, conversion_error
from airshed.operators.conversion import require_known_units, filter_unknown_units
from airshed.operators.joins import broadcast_if_small
from airshed.sources.tables import Tables


def count_unknown_units(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Count rows and sites per period, catalogued parameter and unknown unit label.

    Null and empty labels are counted separately.
    """
    return (
        filter_unknown_units(readings, catalog)
        .groupBy("time_average", "parameter_code", "unit_label")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("site_id").alias("n_sites"))
    )


def count_export_outcomes(
    readings: DataFrame, catalog: Catalog, unit: Unit = Unit.UG_M3
) -> DataFrame:
    """Count readings by the first reason they are dropped from a position-based export, or as ``used`` if kept."""
    outcome = F.coalesce(
        F.when(F.isnull("pollutant_name"), "unknown_parameter"),
        F.when(~F.col("valid_time"), "invalid_time"),
        conversion_error(F.lit(unit)),
        F.when(F.isnull("longitude") | F.isnull("latitude"), "no_position"),
        F.when(F.isnull("measurement"), "no_value").otherwise("used"),
    )
    return (
        readings.join(broadcast_if_small(catalog.pollutants), "parameter_code", "left")
        .join(broadcast_if_small(catalog.units), "unit_label", "left")
        .withColumns({"state_code": F.col("state_fips"), "outcome": outcome})
        .groupBy("time_average", "state_code", "parameter_code", "outcome")
        .agg(F.count("*").alias("n_rows"))
    )


def unknown_units(
    spark: SparkSession, data_dir: str, strict_for: Sequence[str] = ()
) -> DataFrame:
    """Report unit labels that would fail conversion. Raise if any belongs to a parameter in ``strict_for``."""
    tables = Tables(spark, data_dir)
    readings = tables.all_readings()
    catalog = tables.catalog()
    if strict_for:
        require_known_units(readings, catalog, strict_for)
    return count_unknown_units(readings, catalog)


def export_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that a position-based export in ug/m3 includes, and those it drops by reason."""
    tables = Tables(spark, data_dir)
    return count_export_outcomes(tables.all_readings(), tables.catalog())
