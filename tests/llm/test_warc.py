"""Tests for WARC round trips and hand-built records. All corruption is synthetic."""

import gzip
import random
import zlib

import pytest

from airshed.llm import warc
from airshed.llm.queries import archived_pages
from airshed.llm.warc import RecordProblem, page_index, read_warc, write_warc
from airshed.llm.warc_format import FormatError, parse_response
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.rows import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
RESPONSE = (
    RESPONSE_HEADERS
    + b"5;note=x\r\nHello\r\nA\r\n\r\n0\r\nworld\r\n0\r\nExpires: never\r\n\r\n"
)


def make_warc_record(record_id: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"WARC-Record-ID: {record_id}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def make_warc_segments(
    record_id: str,
    block: bytes = RESPONSE,
    total: int | None = None,
    digest: str = "md5:0",
) -> list[bytes]:
    first_headers = (
        "WARC-Type: response",
        "Content-Type: application/http",
        f"WARC-Payload-Digest: {digest}",
    )
    continuation_headers = (
        "WARC-Type: continuation",
        f"WARC-Segment-Origin-ID: {record_id}",
    )
    last_headers = (
        "WARC-Segment-Number: 3",
        f"WARC-Segment-Total-Length: {total or len(block)}",
    )
    return [
        make_warc_record(
            record_id, block[:20], *first_headers, "WARC-Segment-Number: 1"
        ),
        make_warc_record(
            f"{record_id}-2",
            block[20:63],
            *continuation_headers,
            "warc-segment-number: 2",
        ),
        make_warc_record(
            f"{record_id}-3", block[63:], *continuation_headers, *last_headers
        ),
    ]


@pytest.mark.parametrize("whole_file_bytes", [0, 2**20])
def test_segments_are_reassembled_across_files_and_validated(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(warc, "WHOLE_FILE_BYTES", whole_file_bytes)
    cases = {
        "sound": (make_warc_segments("sound") * 2, None),
        "headless": (
            make_warc_segments("headless")[1:],
            RecordProblem.MISSING_SEGMENTS,
        ),
        "gap": (make_warc_segments("gap")[::2], RecordProblem.MISSING_SEGMENTS),
        "unfinished": (
            make_warc_segments("unfinished")[:2],
            RecordProblem.MISSING_SEGMENTS,
        ),
        "twofold": (
            make_warc_segments("twofold")
            + make_warc_segments("twofold", RESPONSE.upper()),
            RecordProblem.CONFLICTING_SEGMENTS,
        ),
        "short": (
            make_warc_segments("short", total=500),
            RecordProblem.WRONG_TOTAL_LENGTH,
        ),
        "huge": (make_warc_segments("huge", RESPONSE * 20), RecordProblem.TOO_LARGE),
        "cut": (
            make_warc_segments("cut", RESPONSE[:70]),
            RecordProblem.BAD_HTTP_FRAMING,
        ),
        "altered": (
            make_warc_segments("altered", digest=f"sha1:{'A' * 32}"),
            RecordProblem.WRONG_DIGEST,
        ),
    }
    records = [segment for segments, _ in cases.values() for segment in segments] + [
        make_warc_record("note", b"as it is", "WARC-Type: metadata")
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "a 100%.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2])) + gzip.compress(records[0])[:30]
    )
    expected = [
        (record_id, problem, None if problem else b"Hello\r\n0\r\nworld")
        for record_id, (_, problem) in cases.items()
    ]
    actual_df = read_warc(spark, str(tmp_path), max_record_bytes=1000).select(
        "record_id", "problem", "payload"
    )
    assert_same_rows(
        actual_df,
        [
            *expected,
            ("note", None, b"as it is"),
            (None, RecordProblem.UNREADABLE_FILE, None),
        ],
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nabc", b"2\r\nabc\r\n0\r\n\r\n", b"-1\r\n\r\n", b"3\r\nabc\r\n"]
)
def test_malformed_chunks_are_rejected(body):
    with pytest.raises(FormatError):
        parse_response(RESPONSE_HEADERS + body)


def test_pages_round_trip_byte_for_byte(spark, tmp_path, nothing_is_small):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n",
        "One",
    ]
    pages = [
        (page_id, f"http://example.org/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    pages += [
        pages[8],
        pages[5],
        (None, None, "One"),
        (20, "a b\r\nWARC-Type: x", "twenty"),
    ]
    write_warc(
        with_conflicting_columns(make_df(spark, pages, PAGES_SCHEMA)),
        f"{tmp_path}/out",
        segment_bytes=110,
        chunk_bytes=7,
    )
    records_df = read_warc(spark, f"{tmp_path}/out")
    payloads_df = records_df.filter("record_type = 'response'").select("payload")
    assert {row.payload for row in payloads_df.collect()} == {
        (html or "").encode() for _, _, html in pages
    }
    revisits = {0: 1, 3: 10, None: 10}
    expected = {
        (page_id, len((html or "").encode()), revisits.get(page_id))
        for page_id, _, html in pages
    }
    assert_same_rows(
        page_index(records_df).select("page_id", "payload_bytes", "refers_to"), expected
    )


def test_each_record_is_a_gzip_member_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    pages = [(1, "u", "same"), (2, "v", "same"), (3, "w", "x" * 2**24)]
    write_warc(
        make_df(spark, pages, PAGES_SCHEMA).coalesce(1),
        f"{tmp_path}/out",
        segment_bytes=2**25,
        revisit_bytes=5,
    )
    (remaining,), members = [
        path.read_bytes() for path in tmp_path.glob("out/part-*.warc.gz")
    ], []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
        assert decompressor.eof
    assert [member[:31] for member in members if member] == [
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ] * 3


def test_page_index_reports_problems_for_unrecoverable_pages(spark, tmp_path):
    pages = [(1, "u", "x" * 2000), (2, "v", "x" * 2000), (3, "w", "small")]
    write_warc(
        make_df(spark, pages, PAGES_SCHEMA), f"{tmp_path}/out", segment_bytes=500
    )
    (tmp_path / "out/damaged.warc").write_bytes(
        b"".join(make_warc_segments("headless")[1:]) + b"not a record\r\n"
    )
    index_df = page_index(read_warc(spark, f"{tmp_path}/out", max_record_bytes=1000))
    expected = [
        (1, None, 2, RecordProblem.TOO_LARGE),
        (2, None, None, RecordProblem.TOO_LARGE),
        (3, 5, None, None),
    ]
    expected += [
        (None, None, None, RecordProblem.MISSING_SEGMENTS),
        (None, None, None, RecordProblem.UNREADABLE_FILE),
    ]
    assert_same_rows(
        index_df.select("page_id", "payload_bytes", "refers_to", "problem"), expected
    )


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_warc(make_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/out")
    assert page_index(read_warc(spark, f"{tmp_path}/out")).collect() == []


def test_archived_pages_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        archived_pages(spark, medium_dir), run_reference_sql("page_records", medium_dir)
    )
