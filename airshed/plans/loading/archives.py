"""Ingestion jobs for the source archives table. Each job reads back and returns its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.datasets import ALL_GROUPS, select_archives, select_datasets
from airshed.operators.readings import MONITOR
from airshed.periods import Period
from airshed.scratch import new_scratch_path
from airshed.sinks.extracted_files import ExtractedFiles
from airshed.sinks.observation_store import ObservationStore
from airshed.sources.archives import ARCHIVE_KEY
from airshed.sources.csv_observations import summarize_datasets, read_observations
from airshed.sources.tables import Tables

PARTICLE_AND_TOXIC_GROUPS = ("pm25_frm", "PM25_nonFRM", "Haps", "SPEC")


def ingest(
    archives: DataFrame,
    store: ObservationStore,
    period: Period,
    groups: Sequence[str] = (ALL_GROUPS,),
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Load only the archives matching the period, groups and years, and return their rows."""
    store.load(select_archives(archives, period, groups, years))
    time_columns = (
        ("date_local", "time_local") if period is Period.HOURLY else ("date_local",)
    )
    return select_datasets(store.observations(), period, groups, years).select(
        "pollutant_group",
        "year",
        *MONITOR,
        "latitude",
        "longitude",
        "parameter_name",
        *time_columns,
        F.col(period.measure).alias("value"),
        "unit_label",
    )


def hourly_archive_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the hourly archives of all pollutant groups into one typed table with site keys."""
    return ingest(
        _read_archives(spark, data_dir), _open_store(spark, out_dir), Period.HOURLY
    )


def daily_archive_ingest_by_group(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    groups: Sequence[str] = PARTICLE_AND_TOXIC_GROUPS,
    years: Sequence[int] = (2011, 2012),
) -> DataFrame:
    """Load only the daily archives for the given pollutant groups and years."""
    return ingest(
        _read_archives(spark, data_dir),
        _open_store(spark, out_dir),
        Period.DAILY,
        groups,
        years,
    )


def reissued_archive_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the first version of each hourly file, then overwrite all its rows if it has been reissued."""
    archives = select_archives(_read_archives(spark, data_dir), Period.HOURLY)
    store = _open_store(spark, out_dir)
    store.load(archives)
    store.refresh(archives)
    return store.observations().selectExpr(
        *ARCHIVE_KEY,
        *MONITOR,
        "date_local",
        "time_local",
        "sample_measurement AS value",
        "unit_label",
    )


def archive_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the archives of all pollutant groups to CSV files, once each, and report every archive's status."""
    archives = _read_archives(spark, data_dir)
    files = ExtractedFiles(spark, out_dir or new_scratch_path(spark, "extracted"))
    files.extract(select_archives(archives, groups=ALL_GROUPS))
    return files.report(archives)


def extracted_csv_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the archives, read the resulting CSV files, and summarize each dataset."""
    files = ExtractedFiles(spark, out_dir or new_scratch_path(spark, "extracted"))
    files.extract(_read_archives(spark, data_dir))
    return summarize_datasets(read_observations(spark, files.csv_dir))


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("source_archives")


def _open_store(spark: SparkSession, out_dir: str | None) -> ObservationStore:
    return ObservationStore(spark, out_dir or new_scratch_path(spark, "store"))
