"""A persistent ledger of the archives a job has seen, so that each path is ingested once."""

from collections.abc import Callable
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.joins import broadcast_if_small
from airshed.sinks.commits import CommitLog
from airshed.sources.archives import (
    ARCHIVE_KEY,
    inspect_archives,
    filter_archive_versions,
)
from airshed.tasks import limit_task_size

_ENTRIES_SCHEMA = """
    file_path string, archive_id bigint, status string, csv_members int, csv_bytes bigint, replaces bigint"""
_METADATA_COLUMNS = (*ARCHIVE_KEY, "csv_members", "csv_bytes")


class ArchiveStatus(StrEnum):
    TAKEN = "taken"
    ALREADY_PRESENT = "already_present"
    UNREADABLE = "unreadable"


class ArchiveLedger:
    """Records one entry per archive version, plus a second if it was skipped and later loaded as a reissue.

    ``replaces`` holds the ID of the version that a reissue supersedes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.commits = CommitLog(spark, folder)

    def entries(self) -> DataFrame:
        return self._read(*self.commits.done().values())

    def current(self) -> DataFrame:
        """Return the current archive version for each path."""
        return _get_current_versions(self.entries())

    def replaced(self) -> DataFrame:
        return (
            self.entries()
            .filter("replaces IS NOT NULL")
            .selectExpr("file_path", "replaces AS archive_id")
        )

    def take(
        self,
        archives: DataFrame,
        process: Callable[[DataFrame, str], None],
        reissues: bool,
    ) -> None:
        """Record new archives, and call ``process`` with the archives to load and the commit directory.

        Loads each path's first complete version or, with ``reissues``, its latest, even if an earlier one was loaded.
        The ledger entries and anything ``process`` writes to the directory are committed atomically. New archives are
        detected by path and ID only.
        """
        # If the versions to read are too many to broadcast, the join that selects them sorts the archives' binary content too.
        with limit_task_size(archives):
            self._take(archives, process, reissues)

    def _take(
        self,
        archives: DataFrame,
        process: Callable[[DataFrame, str], None],
        reissues: bool,
    ) -> None:
        entries = self.entries()
        new_versions = archives.select(*ARCHIVE_KEY).join(
            broadcast_if_small(entries.select(*ARCHIVE_KEY)),
            list(ARCHIVE_KEY),
            "left_anti",
        )
        new_archives = filter_archive_versions(archives, new_versions)
        skipped = entries.filter(
            F.lit(reissues) & (F.col("status") == ArchiveStatus.ALREADY_PRESENT)
        ).select(*_METADATA_COLUMNS)
        if (
            new_archives is None
            and _select_versions_to_load(
                skipped, _get_current_versions(entries), reissues
            ).isEmpty()
        ):
            return
        with self.commits.new() as commit_dir:
            inspected = inspect_archives(
                archives.limit(0) if new_archives is None else new_archives
            )
            inspected.write.parquet(f"{commit_dir}/table=findings")
            inspected = self.commits.read(
                [f"{commit_dir}/table=findings"], inspected.schema
            )
            candidates = (
                inspected.filter("is_complete")
                .select(*_METADATA_COLUMNS)
                .union(skipped)
            )
            selected = _select_versions_to_load(
                candidates, _get_current_versions(entries), reissues
            )
            status = F.when(
                F.col("is_complete"), ArchiveStatus.ALREADY_PRESENT.value
            ).otherwise(ArchiveStatus.UNREADABLE.value)
            unselected = inspected.join(
                selected, list(ARCHIVE_KEY), "left_anti"
            ).select(*_METADATA_COLUMNS, status.alias("status"))
            selected.unionByName(unselected, allowMissingColumns=True).write.parquet(
                f"{commit_dir}/table=archives"
            )
            to_load = filter_archive_versions(
                archives,
                self._read(commit_dir).filter(F.col("status") == ArchiveStatus.TAKEN),
            )
            process(archives.limit(0) if to_load is None else to_load, commit_dir)

    def _read(self, *commit_dirs: str) -> DataFrame:
        return self.commits.read(
            [f"{commit_dir}/table=archives" for commit_dir in commit_dirs],
            _ENTRIES_SCHEMA,
        ).drop("commit")


def _get_current_versions(entries: DataFrame) -> DataFrame:
    loaded = entries.filter(F.col("status") == ArchiveStatus.TAKEN)
    return loaded.groupBy("file_path").agg(F.max("archive_id").alias("archive_id"))


def _select_versions_to_load(
    candidates: DataFrame, current_versions: DataFrame, reissues: bool
) -> DataFrame:
    """Return ledger entries for the archive versions to load."""
    agg_func = F.max if reissues else F.min
    return (
        candidates.groupBy("file_path")
        .agg(agg_func(F.struct(*_METADATA_COLUMNS[1:])).alias("copy"))
        .select("file_path", "copy.*", F.lit(ArchiveStatus.TAKEN).alias("status"))
        .join(
            current_versions.withColumnRenamed("archive_id", "replaces"),
            "file_path",
            "left",
        )
        .filter(
            "replaces IS NULL OR replaces < archive_id"
            if reissues
            else "replaces IS NULL"
        )
    )
