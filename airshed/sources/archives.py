"""Readers for zip archives, represented as rows with ``file_path``, ``archive_id`` and ``fetched_at``.

Tables of fetched archives also have a ``zip_bytes`` column. Without it, the path refers to a file in storage, which
is opened lazily by the task that needs it. Spark can't decompress zip files, so members are streamed in Python
instead of being loaded fully into memory.
"""

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airshed.files import open_in_task
from airshed.operators.joins import broadcast_if_small

# A path can be fetched multiple times; later versions have a higher archive_id.
ARCHIVE_KEY = ("file_path", "archive_id")
BLOCK_BYTES = 2**20

_BYTES_PER_BATCH = 8 * 2**20
_ARCHIVE_KEY_FIELDS = [("file_path", pa.string()), ("archive_id", pa.int64())]
_INSPECTION_SCHEMA = pa.schema(
    [
        *_ARCHIVE_KEY_FIELDS,
        ("is_complete", pa.bool_()),
        ("csv_members", pa.int32()),
        ("csv_bytes", pa.int64()),
    ]
)
_BLOCKS_SCHEMA = pa.schema(
    [
        *_ARCHIVE_KEY_FIELDS,
        ("fetched_at", pa.timestamp("us")),
        ("member", pa.string()),
        ("member_no", pa.int32()),
        ("block_no", pa.int32()),
        ("first_line", pa.string()),
        ("line_no", pa.int64()),
        ("text", pa.string()),
    ]
)
# Errors raised when an archive is truncated, corrupt, encrypted or uses an unsupported compression method.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_zip_files(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Recursively list zip files of any size without opening them. A modified file is a new version of its path.

    ``fetched_at`` is the file's modification time in UTC.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (
        (spark.readStream if streaming else spark.read)
        .format("binaryFile")
        .schema(schema)
    )
    return reader.load(
        folder, pathGlobFilter="*.zip", recursiveFileLookup=True
    ).selectExpr(
        "unix_millis(modificationTime) AS archive_id",
        "path AS file_path",
        "TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds(modificationTime)) AS fetched_at",
    )


def filter_archive_versions(
    archives: DataFrame, versions: DataFrame
) -> DataFrame | None:
    """Return the archives listed in ``versions``, or ``None`` if it is empty.

    The join only filters rows after their bytes are read, so an ID range filter is also pushed down to the scan.
    """
    min_id, max_id = versions.select(F.min("archive_id"), F.max("archive_id")).first()
    if min_id is None:
        return None
    in_range = archives.where(F.col("archive_id").between(min_id, max_id))
    return in_range.join(
        broadcast_if_small(versions.select(*ARCHIVE_KEY)),
        list(ARCHIVE_KEY),
        "left_semi",
    )


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Validate each archive, returning ``is_complete`` and, if complete, ``csv_members`` and ``csv_bytes``.

    An archive is complete if its central directory and all its members are readable and their checksums match.
    """

    def inspect_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                metadata | _inspect_archive(file)
                for metadata, file in iter_archive_rows(batch)
            ]
            yield pa.RecordBatch.from_pylist(results, _INSPECTION_SCHEMA)

    return select_archive_content(archives).mapInArrow(
        inspect_batches, from_arrow_schema(_INSPECTION_SCHEMA)
    )


def read_text_blocks(
    archives: DataFrame, suffix: str = ".csv", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read members ending in ``suffix`` from complete archives, split into blocks at line boundaries.

    Each block holds its member's first non-blank line in ``first_line``, and a range of the subsequent lines in
    ``text``, starting at ``line_no``. This lets multiple tasks parse one large member in parallel.
    """

    def decompress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for metadata, file in (
            row for batch in batches for row in iter_archive_rows(batch)
        ):
            for block_no, block in enumerate(
                _iter_archive_blocks(file, suffix, block_bytes)
            ):
                buffer.append(metadata | block | {"block_no": block_no})
                buffer_size += len(block["text"]) + len(block["first_line"])
                if buffer_size >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, _BLOCKS_SCHEMA)
                    buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _BLOCKS_SCHEMA)

    return select_archive_content(archives, "fetched_at").mapInArrow(
        decompress, from_arrow_schema(_BLOCKS_SCHEMA)
    )


def explode_block_lines(blocks: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per non-blank line, with its ``line_no`` and ``line_text``."""
    lines = blocks.select(
        "*", F.posexplode(F.split("text", "\n")).alias("offset", "line_text")
    )
    numbered = lines.withColumn("line_no", F.col("line_no") + F.col("offset"))
    return numbered.where("line_text != ''").drop("text", "offset")


def read_first_member_lines(archives: DataFrame, suffix: str = ".txt") -> DataFrame:
    """Read numbered lines from each archive's first member ending in ``suffix``, such as a metadata file."""
    blocks = read_text_blocks(archives, suffix).where("member_no = 0")
    is_first_block = F.col("block_no") == 0
    first_line_exprs = {
        "text": F.when(
            is_first_block, F.concat_ws("\n", "first_line", "text")
        ).otherwise(F.col("text")),
        "line_no": F.col("line_no") - is_first_block.cast("int"),
    }
    return explode_block_lines(blocks.withColumns(first_line_exprs)).select(
        *ARCHIVE_KEY, "line_no", "line_text"
    )


def select_archive_content(archives: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the columns required by ``iter_archive_rows``, plus any pass-through ``columns``."""
    return archives.select(
        *ARCHIVE_KEY, *columns, *({"zip_bytes"} & set(archives.columns))
    )


def iter_archive_rows(batch: pa.RecordBatch) -> Iterator[tuple[dict, IO[bytes]]]:
    """Yield each row's metadata and its content as a file object, which stays open until the next iteration."""
    if "zip_bytes" in batch.column_names:
        for row, content in zip(
            batch.drop_columns("zip_bytes").to_pylist(), batch["zip_bytes"], strict=True
        ):
            yield row, io.BytesIO(content.as_py() or b"")
    else:
        for row in batch.to_pylist():
            with open_in_task(row["file_path"]) as file:
                yield row, file


def members(archive: zipfile.ZipFile, suffix: str = ".csv") -> list[zipfile.ZipInfo]:
    return [member for member in archive.infolist() if member.filename.endswith(suffix)]


def _inspect_archive(file: IO[bytes]) -> dict:
    try:
        with zipfile.ZipFile(file) as archive:
            for member in archive.infolist():
                with archive.open(member) as stream:
                    while stream.read(BLOCK_BYTES):
                        pass
            sizes = [member.file_size for member in members(archive)]
    except _ARCHIVE_READ_ERRORS:
        return {"is_complete": False}
    return {"is_complete": True, "csv_members": len(sizes), "csv_bytes": sum(sizes)}


def _iter_archive_blocks(
    file: IO[bytes], suffix: str, block_bytes: int
) -> Iterator[dict]:
    with zipfile.ZipFile(file) as archive:
        for member_no, member in enumerate(members(archive, suffix)):
            with archive.open(member) as stream:
                for block in _iter_member_blocks(stream, block_bytes):
                    yield block | {"member": member.filename, "member_no": member_no}


def _iter_member_blocks(stream: IO[bytes], block_bytes: int) -> Iterator[dict]:
    reader = io.TextIOWrapper(
        stream, encoding="utf-8-sig", errors="replace", newline="\n"
    )
    lines = enumerate(
        (line.rstrip("\r\n") for line in iter(reader.readline, "")), start=2
    )
    line_no, first_line = next(
        ((next_line_no, line) for next_line_no, line in lines if line), (None, None)
    )
    while first_line is not None:
        block = reader.read(block_bytes) + reader.readline()
        yield {
            "first_line": first_line,
            "line_no": line_no,
            "text": block.replace("\r\n", "\n").rstrip("\r"),
        }
        if len(block) < block_bytes:
            return
        line_no += block.count("\n")
