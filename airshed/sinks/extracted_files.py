"""Extract CSV files from archives, byte for byte, for tools that can't read archives."""

import shutil
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from typing import IO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.datasets import csv_name, select_archives, tag_archives
from airshed.files import StoragePath, resolve_arrow_filesystem
from airshed.sinks.archive_ledger import ArchiveLedger, ArchiveStatus
from airshed.sources.archives import (
    BLOCK_BYTES,
    ARCHIVE_KEY,
    iter_archive_rows,
    members,
    select_archive_content,
)


class ExtractedFiles:
    """A sink that writes each archive's first CSV member to ``<csv_dir>/<sender folder>/<csv name>``.

    Additional members use the same name under ``member=2``, ``member=3`` and so on, to avoid collisions.
    Executors write through Arrow file systems, which support local, HDFS, S3, GCS and Azure paths.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.csv_dir = f"{folder}/csv"
        self._csv_path = StoragePath(spark, self.csv_dir)
        self._ledger = ArchiveLedger(spark, f"{folder}/ledger")

    def extract(self, archives: DataFrame) -> None:
        """Extract the first complete version of each path, skipping those extracted by previous runs."""
        self._csv_path.make_folder()
        self._ledger.take(
            select_archives(archives), self._write_members, reissues=False
        )

    def report(self, archives: DataFrame) -> DataFrame:
        """Return each archive's extraction status. Archives with no ledger entry are reported as ``bad_name``."""
        entries = tag_archives(
            archives.select(*ARCHIVE_KEY).join(
                self._ledger.entries(), list(ARCHIVE_KEY), "left"
            )
        )
        is_extracted = F.col("status") == ArchiveStatus.TAKEN
        return entries.select(
            "archive_id",
            F.when(is_extracted, "extracted")
            .otherwise(F.coalesce("status", F.lit("bad_name")))
            .alias("status"),
            F.when(is_extracted, csv_name()).alias("csv_name"),
            *(
                F.when(is_extracted, F.col(name)).alias(name)
                for name in ("csv_members", "csv_bytes")
            ),
        )

    def _write_members(self, archives: DataFrame, commit_folder: str) -> None:
        uri = self._csv_path.uri()

        def extract_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = resolve_arrow_filesystem(uri)
            for batch in batches:
                paths = [
                    path
                    for row, file in iter_archive_rows(batch)
                    for path in _unpack(
                        file, filesystem, root, row["file_path"], row["name"]
                    )
                ]
                yield pa.record_batch({"path": pa.array(paths, pa.string())})

        named_archives = select_archive_content(archives, csv_name().alias("name"))
        named_archives.mapInArrow(extract_batches, "path string").write.parquet(
            f"{commit_folder}/table=files"
        )


def _unpack(
    file: IO[bytes], filesystem: FileSystem, root: str, file_path: str, output_name: str
) -> Iterator[str]:
    with zipfile.ZipFile(file) as archive:
        for member_no, member in enumerate(members(archive), start=1):
            path_parts = (
                root,
                _sanitize_sender_folder(file_path),
                f"member={member_no}" if member_no > 1 else "",
            )
            folder = "/".join(filter(None, path_parts))
            target_path = f"{folder}/{output_name}"
            if filesystem.get_file_info(target_path).type == FileType.NotFound:
                # Write to a temporary file and rename it, so a failed task leaves no partial file at the target path.
                temp_path = f"{folder}/.{output_name}.{uuid.uuid4().hex}"
                filesystem.create_dir(folder)
                with archive.open(member) as source, filesystem.open_output_stream(
                    temp_path, None
                ) as sink:
                    shutil.copyfileobj(source, sink, BLOCK_BYTES)
                filesystem.move(temp_path, target_path)
            yield target_path


def _sanitize_sender_folder(file_path: str) -> str:
    """Encode an archive's parent folder as a single, non-hidden path segment, preventing path traversal."""
    prefix = file_path[: file_path.rfind("/") + 1]
    name = quote(prefix[:-1] if prefix.strip("/") else prefix, safe="")
    return f"%{ord(name[0]):02X}{name[1:]}" if name.startswith((".", "_")) else name
