"""Detect changes in reissued yearly files to identify stale exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.datasets import select_archives
from airshed.operators.joins import join_skewed_lookup
from airshed.operators.readings import MONITOR, SERIES
from airshed.periods import Period
from airshed.scratch import materialize
from airshed.sinks.observation_store import parse_archive_lines
from airshed.sources.archives import ARCHIVE_KEY, inspect_archives
from airshed.sources.tables import Tables

_READING_KEY = ("file_path", *MONITOR, "date_local", "time_local")


def count_reissue_changes(archives: DataFrame) -> DataFrame:
    """Diff each file's first and last complete versions, counting readings by change type per site and parameter.

    Readings are keyed by monitor and unparsed start time. A reading is revised if its set of (value, unit) pairs
    differs, so line order and duplicate lines are ignored. Files with only one version aren't opened.
    """
    selected_archives = select_archives(archives)
    versions = materialize(
        _get_first_and_last_versions(selected_archives), "reissued-copies"
    )
    lines = parse_archive_lines(
        join_skewed_lookup(selected_archives, versions, ARCHIVE_KEY, "left_semi")
    ).filter("fits_header")
    is_hourly = F.col("time_average") == Period.HOURLY
    normalized_columns = {
        "time_local": F.when(is_hourly, F.col("time_local")),
        "value": F.when(is_hourly, F.col(Period.HOURLY.measure)).otherwise(
            F.col(Period.DAILY.measure)
        ),
    }
    change_flags = (
        join_skewed_lookup(lines, versions, ARCHIVE_KEY)
        .withColumns(normalized_columns)
        .groupBy(*_READING_KEY, "value", "unit_label")
        .agg(
            F.expr("bool_or(NOT is_new) AS in_old"), F.expr("bool_or(is_new) AS in_new")
        )
        .groupBy(*_READING_KEY)
        .agg(
            *map(
                F.expr,
                (
                    "bool_or(in_old) AS was",
                    "bool_or(in_new) AS now",
                    "bool_and(in_old = in_new) AS same",
                ),
            )
        )
    )
    return change_flags.groupBy("file_path", *SERIES).agg(
        F.expr("count_if(NOT was) AS n_added"),
        F.expr("count_if(NOT now) AS n_withdrawn"),
        F.expr("count_if(was AND now AND NOT same) AS n_revised"),
        F.expr("count_if(same) AS n_unchanged"),
    )


def _get_first_and_last_versions(archives: DataFrame) -> DataFrame:
    version_counts = archives.groupBy("file_path").count()
    reissued = join_skewed_lookup(
        archives, version_counts.filter("count > 1"), ["file_path"], "left_semi"
    )
    return (
        inspect_archives(reissued)
        .filter("is_complete")
        .groupBy("file_path")
        .agg(F.min("archive_id").alias("old_id"), F.max("archive_id").alias("new_id"))
        .filter("old_id < new_id")
        .selectExpr(
            "file_path", "stack(2, old_id, false, new_id, true) AS (archive_id, is_new)"
        )
    )


def reissue_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many readings the reissued yearly files added, withdrew or revised."""
    return count_reissue_changes(Tables(spark, data_dir).read("source_archives"))
