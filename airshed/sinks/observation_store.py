"""Typed observation tables, loaded from zip archives: one per period, partitioned by group and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.datasets import select_archives, select_datasets, tag_archives
from airshed.operators.joins import join_skewed_lookup
from airshed.periods import Period
from airshed.session import use_default_settings
from airshed.sinks.archive_ledger import ArchiveLedger, ArchiveStatus
from airshed.sources.archives import ARCHIVE_KEY, explode_block_lines, read_text_blocks
from airshed.sources.csv_observations import (
    FIELDS,
    WRONG_FIELD_COUNT,
    parse_lines,
    with_column_indices,
)
from airshed.tasks import limit_task_size

_DATASET_KEY = ("time_average", "pollutant_group", "year")
_TYPED_COLUMNS = ("site_id", *(name for name, _, _ in FIELDS), "received_at")
_LINES_SCHEMA = f"""
    file_path string, archive_id bigint, member string, line_no bigint, line_text string, site_id string,
    {", ".join(f"{name} {data_type}" for name, data_type, _ in FIELDS)}, received_at timestamp_ntz,
    outcome string, time_average string, pollutant_group string, year int"""
_LOADED = "loaded"
# Each task writes to only a few partitions. One open writer per partition avoids buffering and sorting all its rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class ObservationStore:
    """Observation tables with idempotent, atomic loads. Previously seen archives are not reopened."""

    def __init__(self, spark: SparkSession, folder: str):
        self.ledger = ArchiveLedger(spark, folder)

    def load(self, archives: DataFrame) -> None:
        """Load the first complete version of each path that follows the naming convention and isn't loaded yet."""
        self.ledger.take(select_archives(archives), _write_lines, reissues=False)

    def refresh(self, archives: DataFrame) -> None:
        """Load the latest complete version of each path, replacing all rows from any earlier version."""
        self.ledger.take(select_archives(archives), _write_lines, reissues=True)

    def observations(self, period: Period | str | None = None) -> DataFrame:
        """Return observations for one or both periods. Filters on ``pollutant_group`` and ``year`` prune partitions."""
        loaded = select_datasets(self._lines(_LOADED), period)
        return loaded.select(*ARCHIVE_KEY, *_DATASET_KEY, *_TYPED_COLUMNS)

    def rejected_lines(self) -> DataFrame:
        """Return the quarantined lines with their raw text."""
        return self._lines(WRONG_FIELD_COUNT).selectExpr(
            *ARCHIVE_KEY, "member", "line_no", "line_text", "outcome AS reason"
        )

    def rejected_archives(self) -> DataFrame:
        """Return the archives quarantined as unreadable."""
        unreadable = self.ledger.entries().filter(
            F.col("status") == ArchiveStatus.UNREADABLE
        )
        return unreadable.selectExpr(*ARCHIVE_KEY, "status AS reason")

    def load_report(self) -> DataFrame:
        """Return the loaded version of each path with its counts of loaded rows, rejected lines and sites."""
        per_site = self.observations().groupBy(*ARCHIVE_KEY, "site_id").count()
        loaded = per_site.groupBy(*ARCHIVE_KEY).agg(
            F.sum("count").alias("rows_loaded"), F.count("site_id").alias("n_sites")
        )
        rejected = (
            self.rejected_lines()
            .groupBy(*ARCHIVE_KEY)
            .agg(F.count("*").alias("lines_rejected"))
        )
        report = (
            self.ledger.current()
            .join(loaded, list(ARCHIVE_KEY), "left")
            .join(rejected, list(ARCHIVE_KEY), "left")
        )
        return report.select(
            *ARCHIVE_KEY, "rows_loaded", "lines_rejected", "n_sites"
        ).fillna(0)

    def _lines(self, outcome: str) -> DataFrame:
        commits = self.ledger.commits
        lines = commits.read(
            [f"{folder}/table=lines" for folder in commits.done().values()],
            _LINES_SCHEMA,
        )
        return join_skewed_lookup(
            lines.filter(F.col("outcome") == outcome),
            self.ledger.replaced(),
            ARCHIVE_KEY,
            "left_anti",
        )


def parse_archive_lines(archives: DataFrame) -> DataFrame:
    """Parse the data lines of complete archives, adding file name metadata and the fetch time as ``received_at``."""
    # Each archive is decompressed by one task, but parsing dominates the cost. The shuffle coalesces a dataset's small
    # archives and splits large ones into chunks, which grow with the archive to limit the number of small files.
    blocks = tag_archives(read_text_blocks(archives)).withColumn(
        "piece", F.floor(F.sqrt("block_no"))
    )
    rebalanced = blocks.hint("rebalance", *_DATASET_KEY, "piece").withColumnRenamed(
        "fetched_at", "received_at"
    )
    return parse_lines(explode_block_lines(with_column_indices(rebalanced)))


def _write_lines(archives: DataFrame, folder: str) -> None:
    is_valid = F.col("fits_header")
    lines = parse_archive_lines(archives).select(
        *ARCHIVE_KEY,
        *(
            F.when(~is_valid, F.col(name)).alias(name)
            for name in ("member", "line_no", "line_text")
        ),
        *_TYPED_COLUMNS,
        F.when(is_valid, _LOADED).otherwise(WRONG_FIELD_COUNT).alias("outcome"),
        *_DATASET_KEY,
    )
    # Limit the task size because lines expand to about 30 times their shuffle size.
    with limit_task_size(archives), use_default_settings(
        archives.sparkSession, _CONCURRENT_WRITER_SETTINGS
    ):
        lines.write.partitionBy("outcome", *_DATASET_KEY).parquet(
            f"{folder}/table=lines"
        )
