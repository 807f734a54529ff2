"""Read and write web pages as WARC archives, supporting revisit records, segmented records and chunked responses.

A record may be split into segments spread across files in any order. The reader groups segments by origin record id
and validates their numbering and total length before concatenating their bytes.
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from enum import StrEnum
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airshed.files import StoragePath, open_in_task
from airshed.llm import warc_format
from airshed.llm.text import null_to_empty
from airshed.llm.warc_format import FormatError, Headers
from airshed.operators.joins import join_skewed_lookup
from airshed.scratch import materialize
from airshed.session import use_default_settings

PAGE_ID = "WARC-Page-ID"
# Spark loads files up to this size whole, from any storage; tasks stream larger files directly.
WHOLE_FILE_BYTES = 32 * 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BYTES_PER_BATCH = 2**20
# Tasks consume a few rows at a time, so large batches would only fill buffers on both the JVM and Python sides.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "256k"}
_ROWS_PER_BATCH = 64
_MEMBER_SCHEMA = pa.schema([("member", pa.binary())])
_COMMON_FIELDS = [
    ("warc_file", pa.string()),
    ("headers", pa.map_(pa.string(), pa.string())),
    ("problem", pa.string()),
]
_STORED_SCHEMA = pa.schema([*_COMMON_FIELDS, ("block", pa.binary())])
_DECODED_SCHEMA = pa.schema(
    [
        *_COMMON_FIELDS,
        ("http_status", pa.int32()),
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
    ]
)


class RecordProblem(StrEnum):
    UNREADABLE_FILE = "unreadable_file"
    CONFLICTING_SEGMENTS = "conflicting_segments"
    MISSING_SEGMENTS = "missing_segments"
    WRONG_TOTAL_LENGTH = "wrong_total_length"
    TOO_LARGE = "too_large"
    BAD_HTTP_FRAMING = "bad_http_framing"
    WRONG_DIGEST = "wrong_digest"


def write_warc(
    pages: DataFrame,
    folder: str,
    segment_bytes: int = 2**20,
    chunk_bytes: int = 4096,
    revisit_bytes: int = 0,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a folder that must not already exist.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the highest id is written as a response and
    the others as revisit records, with ties broken by URL. Null HTML becomes an empty payload, and a null id or URL is
    omitted from the headers. Duplicate rows produce identical records. Other columns are ignored.
    """
    payload = null_to_empty(F.col("html")).cast("binary")
    page = F.struct("page_id", F.make_valid_utf8("url").alias("url"))
    captures = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    originals = (
        captures.where(F.length("payload") >= revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    encoder = _PageEncoder(
        segment_bytes, chunk_bytes, f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    joined = join_skewed_lookup(captures, originals, ["content"], "left").select(
        "page", "payload", "original"
    )
    with use_default_settings(pages.sparkSession, _SMALL_BATCH_CONF):
        _write_members(_flat_map(joined, encoder.members, _MEMBER_SCHEMA), folder)


def read_warc(
    spark: SparkSession, folder: str, max_record_bytes: int = 2**28
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder into one row per record, reassembling segments.

    Columns are ``record_id``, ``record_type``, ``url``, ``warc_file``, ``headers`` (keyed by lower-case name),
    ``http_status``, ``payload`` and ``payload_digest``. Records other than HTTP responses use their block as payload.

    Nothing is silently dropped: an unrecoverable record, or the unreadable remainder of a file, becomes a row with a
    ``problem`` and no payload. This includes segmented records over ``max_record_bytes``. Segments are deduplicated,
    but each copy of an unsegmented record gets its own row.
    """
    all_files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    is_small = F.col("length") <= WHOLE_FILE_BYTES
    large_files = all_files.where(~is_small).select(
        "path", F.lit(None).cast("binary").alias("content")
    )
    files = all_files.where(is_small).select("path", "content").unionByName(large_files)

    def read_unsegmented_records(file: dict) -> Iterator[dict]:
        return (
            _decode_record(record)
            for record in _read_stored_records(**file)
            if not _is_segment(record)
        )

    segments = _flat_map(
        files,
        lambda file: filter(_is_segment, _read_stored_records(**file)),
        _STORED_SCHEMA,
    )
    reassembled = _reassemble_segments(
        materialize(segments, "warc-segments"), max_record_bytes
    )
    decoded = _flat_map(
        reassembled, lambda record: [_decode_record(record)], _DECODED_SCHEMA
    )
    records = _flat_map(files, read_unsegmented_records, _DECODED_SCHEMA).unionByName(
        decoded
    )
    header_columns = _origin_record_id().alias("record_id"), _header("warc-type").alias(
        "record_type"
    )
    return records.select(*header_columns, _header("warc-target-uri").alias("url"), "*")


def page_index(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit from ``read_warc``, with the size and digest of its full payload.

    ``refers_to`` is the ``page_id`` of the response that a revisit references. If that response is missing, the size
    and digest are null. An unrecoverable page and its revisits have a ``problem`` instead of a size and digest.
    Corrupt records of unknown type are also included.
    """
    is_unknown = F.expr(
        "problem IS NOT NULL AND (record_type IS NULL OR record_type = 'continuation')"
    )
    captures = records.where(
        F.col("record_type").isin("response", "revisit") | is_unknown
    ).select(
        _header(PAGE_ID.lower()).try_cast("bigint").alias("page_id"),
        "url",
        "record_id",
        "record_type",
        F.coalesce(_header("warc-refers-to"), "record_id").alias("response_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        "problem",
    )
    with use_default_settings(records.sparkSession, _SMALL_BATCH_CONF):
        captures = materialize(captures.distinct(), "warc-captures")
    payload_columns = ["payload_bytes", "payload_digest"]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = captures.where(~is_revisit)
    revisits = captures.where(is_revisit)
    revisited = join_skewed_lookup(
        responses,
        revisits.select("response_id").distinct(),
        ["response_id"],
        "left_semi",
    )
    targets = revisited.selectExpr(
        "response_id", "page_id AS refers_to", "problem AS inherited", *payload_columns
    )
    resolved = join_skewed_lookup(
        revisits.drop(*payload_columns), targets, ["response_id"], "left"
    )
    resolved = resolved.withColumn("problem", F.coalesce("problem", "inherited"))
    combined = responses.unionByName(resolved, allowMissingColumns=True)
    return combined.select(
        "page_id", *payload_columns, "record_type", "refers_to", "url", "problem"
    )


@dataclass(frozen=True)
class _PageEncoder:
    segment_bytes: int
    chunk_bytes: int
    date: str

    def members(self, capture: dict) -> Iterator[dict]:
        """Yield a page's records as gzip members, each with its trailing zero byte removed."""
        for headers, block in self._records(**capture):
            member = warc_format.encode_gzip_record(headers, block)
            # A gzip member ends with its little-endian uncompressed size. If the record is so large that the last
            # byte is nonzero, append an empty member to supply the zero.
            yield {
                "member": (
                    member + gzip.compress(b"", mtime=0) if member[-1] else member
                )[:-1]
            }

    def _records(
        self, page: dict, payload: bytes, original: dict | None
    ) -> Iterator[tuple[Headers, bytes]]:
        digest = warc_format.payload_digest(payload)
        record_id = _make_record_id(page, digest)
        common = {"WARC-Date": self.date, **_present({"WARC-Target-URI": page["url"]})}
        page_headers = {
            "WARC-Record-ID": record_id,
            **common,
            **_present({PAGE_ID: page["page_id"]}),
        }
        page_headers["WARC-Payload-Digest"] = f"sha1:{digest}"
        if original not in (None, page):
            target = {
                "WARC-Refers-To": _make_record_id(original, digest),
                "WARC-Refers-To-Target-URI": original["url"],
            }
            yield {
                "WARC-Type": "revisit",
                **page_headers,
                "WARC-Profile": _REVISIT_PROFILE,
                **_present(target),
            }, b""
            return
        headers = {
            "WARC-Type": "response",
            **page_headers,
            "Content-Type": "application/http; msgtype=response",
        }
        block = warc_format.build_chunked_response(payload, self.chunk_bytes)
        offsets = range(0, len(block), self.segment_bytes)
        for number, offset in enumerate(offsets, start=1):
            if number > 1:
                headers = {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": _make_record_id(page, digest, number),
                    **common,
                }
                headers["WARC-Segment-Origin-ID"] = record_id
            if len(offsets) > 1:
                total_length = len(block) if number == len(offsets) else None
                headers |= _present(
                    {
                        "WARC-Segment-Number": number,
                        "WARC-Segment-Total-Length": total_length,
                    }
                )
            yield headers, block[offset : offset + self.segment_bytes]


def _make_record_id(page: dict, digest: str, segment_number: int = 1) -> str:
    """Build a deterministic record id, so that retried tasks and tasks writing revisits compute the same value."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest, segment_number))).urn}>"


def _present(fields: dict[str, object]) -> Headers:
    """Return the non-null fields, with whitespace and control characters percent-encoded."""
    escape = lambda value: re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), str(value)
    )
    return {name: escape(value) for name, value in fields.items() if value is not None}


def _write_members(members: DataFrame, folder: str) -> None:
    """Write gzip members to ``.warc.gz`` files using Spark's text writer.

    The text writer passes bytes through unchanged, supports any storage and commits each task's file exactly once.
    It requires a separator after each row, so the separator is used to restore each member's trailing zero byte.
    """
    members.select(F.col("member").cast("string")).write.text(
        folder, compression="none", lineSep="\0"
    )
    output_dir = StoragePath(members.sparkSession, folder)
    for name in output_dir.names():
        if name.endswith(".txt"):
            output_dir.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def _read_stored_records(path: str, content: bytes | None) -> Iterator[dict]:
    with open_in_task(path) if content is None else io.BytesIO(content) as raw_stream:
        stream = (
            gzip.GzipFile(fileobj=raw_stream) if path.endswith(".gz") else raw_stream
        )
        try:
            for headers, block in warc_format.read_records(stream):
                yield {
                    "warc_file": path,
                    "headers": headers,
                    "block": block,
                    "problem": None,
                }
        except (FormatError, EOFError, gzip.BadGzipFile, zlib.error):
            yield {
                "warc_file": path,
                "headers": {},
                "block": None,
                "problem": RecordProblem.UNREADABLE_FILE.value,
            }


def _is_segment(record: dict) -> bool:
    return (
        "warc-segment-number" in record["headers"]
        or record["headers"].get("warc-type") == "continuation"
    )


def _reassemble_segments(raw_segments: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return one row per origin record: its first segment's file and headers, and the full block or a ``problem``."""
    segments = raw_segments.withColumns(
        {
            "origin": F.coalesce(_origin_record_id(), F.lit("")),
            "number": F.coalesce(
                _header("warc-segment-number").try_cast("bigint"), F.lit(0)
            ),
            "total": _header("warc-segment-total-length").try_cast("bigint"),
        }
    )
    versions = segments.groupBy(
        "origin",
        "number",
        "total",
        F.length("block").alias("size"),
        F.xxhash64("block"),
    )
    total_size = F.sum("size")
    has_gaps = (
        (F.min("number") != 1)
        | (F.max("number") != F.count("*"))
        | F.max_by("total", "number").isNull()
    )
    problem = (
        F.when(
            F.count_distinct("number") < F.count("*"),
            RecordProblem.CONFLICTING_SEGMENTS.value,
        )
        .when(has_gaps, RecordProblem.MISSING_SEGMENTS.value)
        .when(
            total_size != F.max_by("total", "number"),
            RecordProblem.WRONG_TOTAL_LENGTH.value,
        )
        .when(total_size > max_record_bytes, RecordProblem.TOO_LARGE.value)
    )
    origins = (
        versions.agg(
            F.min_by(F.struct("warc_file", "headers"), "warc_file").alias("head")
        )
        .groupBy("origin")
        .agg(F.min_by("head", "number").alias("head"), problem.alias("problem"))
    )
    origins = materialize(origins, "warc-origins")
    valid = join_skewed_lookup(
        segments,
        origins.where("problem IS NULL").select("origin"),
        ["origin"],
        "left_semi",
    )
    sorted_blocks = F.sort_array(F.collect_set(F.struct("number", "block"))).block
    blocks = valid.groupBy("origin").agg(
        F.array_join(sorted_blocks.cast("array<string>"), "")
        .cast("binary")
        .alias("block")
    )
    return origins.join(blocks, "origin", "left").select("head.*", "problem", "block")


def _decode_record(record: dict) -> dict:
    headers = dict(record["headers"])
    status = None
    payload = record["block"]
    if record["problem"]:
        return record
    if headers.get("warc-type") == "response" and headers.get(
        "content-type", ""
    ).startswith("application/http"):
        try:
            status, payload = warc_format.parse_response(payload)
        except FormatError:
            return record | {"problem": RecordProblem.BAD_HTTP_FRAMING.value}
    digest = warc_format.payload_digest(payload)
    declared_digest = re.fullmatch(
        "SHA1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "").upper()
    )
    if status is not None and declared_digest and declared_digest[1] != digest:
        return record | {"problem": RecordProblem.WRONG_DIGEST.value}
    return record | {
        "http_status": status,
        "payload": payload,
        "payload_digest": digest,
    }


def _header(name: str) -> Column:
    return F.col("headers")[name]


def _origin_record_id() -> Column:
    """Return the origin record id for a continuation segment, otherwise the record's own id."""
    return F.coalesce(_header("warc-segment-origin-id"), _header("warc-record-id"))


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Map each row to zero or more output rows, buffering only a few megabytes at a time."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        buffer, buffered_bytes = [], 0
        for result in (
            result
            for chunk in chunks
            for row in chunk.to_pylist()
            for result in func(row)
        ):
            buffer.append(result)
            buffered_bytes += 1024 + sum(
                len(value) for value in result.values() if isinstance(value, bytes)
            )
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))
