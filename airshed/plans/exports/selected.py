"""Export selected pollutants, years and regions with user-defined labels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import Catalog
from airshed.datasets import (
    ALL_GROUPS,
    parse_groups,
    select_archives,
    select_datasets,
    tag_archives,
)
from airshed.functions.codes import parse_fips
from airshed.functions.times import extract_year
from airshed.functions.units import Unit
from airshed.operators.layouts import AMET_LOCATIONS, AMET_VALUES, Layout
from airshed.operators.readings import to_readings
from airshed.operators.selection import (
    validate_labels,
    filter_parameters,
    filter_region,
    select_pollutants,
)
from airshed.periods import Period
from airshed.plans.exports.export import Export, build_expected_outputs, export_readings
from airshed.scratch import new_scratch_path
from airshed.sinks.observation_store import ObservationStore
from airshed.sources.csv_observations import WRONG_FIELD_COUNT, read_csv_lines
from airshed.sources.tables import Tables

# Parameter codes for a model evaluation study, mapped to the labels used in its files.
DEFAULT_PARAMETER_LABELS = {
    "42101": "CO",
    "42603": "NOX",
    "43218": "13BUTADIENE",
    "43502": "FORMALDEHYDE",
    "43503": "ACETALDEHYDE",
    "43505": "ACROLEIN",
    "45201": "BENZENE",
    "88101": "PM25_FRM",
    "88403": "SO4",
    "88502": "PM25_nonFRM",
}


@dataclass(frozen=True)
class ExportSettings:
    """Export configuration, validated on construction before any data is read.

    ``labels`` maps parameter codes to output names. ``groups`` selects which archives to read.
    ``None`` for years, states or counties disables that filter.
    """

    labels: Mapping[str, str]
    period: Period | str = Period.HOURLY
    groups: Sequence[str] = (ALL_GROUPS,)
    years: Sequence[int] | None = None
    states: Sequence[int | str] | None = None
    counties: Sequence[int | str] | None = None
    unit: Unit | str = Unit.UG_M3
    layouts: Sequence[Layout] = (AMET_VALUES, AMET_LOCATIONS)
    legacy: bool = False
    strict: bool = False

    def __post_init__(self):
        validate_labels(self.labels)
        Period(self.period)
        Unit(self.unit)
        parse_groups(self.groups)
        parse_fips(self.states or ())
        parse_fips(self.counties or ())


def export_observations(
    observations: DataFrame,
    catalog: Catalog,
    settings: ExportSettings,
    out_dir: str,
    objectives: DataFrame | None = None,
    quarantined: Mapping[str, DataFrame] | None = None,
) -> Export:
    """Write one output per label, year and layout. The by-objective layout requires ``objectives``."""
    catalog.require(settings.labels)
    readings = (
        to_readings(observations, settings.period)
        .transform(filter_region, settings.states, "state")
        .transform(filter_region, settings.counties, "county")
        .transform(select_pollutants, settings.labels)
    )
    if settings.years is not None and "file_year" not in readings.columns:
        # Keep readings with an unparseable year so that they are quarantined downstream.
        year = extract_year(F.col("date_local"))
        readings = readings.filter(year.isNull() | year.isin(list(settings.years)))
    labels = select_pollutants(catalog.pollutants, settings.labels).select("pollutant")
    return export_readings(
        readings,
        catalog,
        settings.layouts,
        f"{out_dir}/{settings.period}",
        unit=settings.unit,
        by=("pollutant",),
        objectives=(
            None
            if objectives is None
            else filter_parameters(objectives, settings.labels)
        ),
        legacy=settings.legacy,
        strict=settings.strict,
        set_aside=quarantined,
        expected=build_expected_outputs(labels, [settings.period], settings.years),
    )


def export_csv_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    catalog: Catalog,
    settings: ExportSettings,
    out_dir: str,
    objectives: DataFrame | None = None,
) -> Export:
    """Export readings from extracted CSV files, skipping files whose name indicates a different period."""
    catalog.require(settings.labels)
    file_period = F.col("time_average")
    lines = read_csv_lines(spark, paths).filter(
        file_period.isNull() | (file_period == Period(settings.period))
    )
    malformed = lines.filter("NOT fits_header").select(
        "file_path", "line_text", F.lit(WRONG_FIELD_COUNT).alias("reason")
    )
    return export_observations(
        lines.filter("fits_header"),
        catalog,
        settings,
        out_dir,
        objectives,
        {"lines": malformed},
    )


def export_archives(
    archives: DataFrame,
    catalog: Catalog,
    settings: ExportSettings,
    out_dir: str,
    objectives: DataFrame | None = None,
) -> Export:
    """Export readings from zip archives, taking each output's year from the archive name.

    The selected archives are first loaded into ``<out_dir>/store``, so later runs read only new archives.
    """
    catalog.require(settings.labels)

    def filter_datasets(df: DataFrame) -> DataFrame:
        return select_datasets(df, settings.period, settings.groups, settings.years)

    store = ObservationStore(archives.sparkSession, f"{out_dir}/store")
    store.load(
        select_archives(archives, settings.period, settings.groups, settings.years)
    )
    observations = filter_datasets(store.observations()).withColumnRenamed(
        "year", "file_year"
    )
    rejected = {"archives": store.rejected_archives(), "lines": store.rejected_lines()}
    quarantined = {
        kind: filter_datasets(tag_archives(df)).select(df.columns)
        for kind, df in rejected.items()
    }
    return export_observations(
        observations, catalog, settings, out_dir, objectives, quarantined
    )


def regional_amet_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export AMET value and location files for two counties from the 2011 hourly SO2 archives."""
    tables = Tables(spark, data_dir)
    settings = ExportSettings(
        {"42401": "SO2"},
        Period.HOURLY,
        groups=["SO2"],
        years=[2011],
        states=["45"],
        counties=["019", "015"],
    )
    out_dir = out_dir or new_scratch_path(spark, "regional")
    export = export_archives(
        tables.read("source_archives"), tables.catalog(), settings, out_dir
    )
    return export.lines().select(AMET_VALUES.field_names)


def multi_pollutant_amet_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export hourly AMET value and location files for ten parameters, across all years and states, in one pass."""
    tables = Tables(spark, data_dir)
    settings = ExportSettings(DEFAULT_PARAMETER_LABELS, Period.HOURLY)
    out_dir = out_dir or new_scratch_path(spark, "study")
    export = export_observations(
        tables.read("hourly_obs"), tables.catalog(), settings, out_dir
    )
    return export.lines().select(AMET_VALUES.field_names)
