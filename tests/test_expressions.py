"""Tests comparing column expressions with Python's standard parsers on batches of edge-case strings."""

import csv
import datetime
import io
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airshed.functions import codes, csv_text, times
from tests.comparison import assert_same_rows, collect_tuples
from tests.rows import make_df


def generate_mutations(text: str, alphabet: str) -> set[str]:
    """Return variants of ``text`` with up to two characters deleted or replaced, or one prepended or appended."""
    variants = set()
    for i, j in itertools.combinations(range(len(text)), 2):
        for char_i, char_j in itertools.product(
            ["", text[i], *alphabet], ["", text[j], *alphabet]
        ):
            variants.add(f"{text[:i]}{char_i}{text[i + 1 : j]}{char_j}{text[j + 1 :]}")
    return (
        variants
        | {f"{text}{char}" for char in alphabet}
        | {f"{char}{text}" for char in alphabet}
    )


def parse_datetime_strict(
    date: str | None, time: str | None
) -> datetime.datetime | None:
    if not (
        re.fullmatch(r"\d{4}-\d\d-\d\d", date or "", re.A)
        and re.fullmatch(r"\d\d:\d\d", time or "", re.A)
    ):
        return None
    try:
        return datetime.datetime.strptime(f"{date} {time}", "%Y-%m-%d %H:%M")
    except ValueError:
        return None


def test_timestamp_validation_matches_strict_parser(spark):
    alphabet = "0346 \t+-:.TZ٣"
    cases = [
        (date, "02:00")
        for date in generate_mutations("2012-02-29", alphabet)
        | {None, "2011-03-13", "0000-01-01"}
    ]
    cases += [
        ("2011-11-06", time)
        for time in generate_mutations("21:59", alphabet) | {None, ""}
    ]
    date, time = F.col("date"), F.col("time")
    is_valid = times.is_valid_start(date, time)
    df = make_df(spark, cases, "date string, time string")
    actual_df = df.select(
        "*", is_valid, F.when(is_valid, times.parse_start_timestamp(date, time))
    )
    assert_same_rows(
        actual_df,
        [
            (
                *case,
                parse_datetime_strict(*case) is not None,
                parse_datetime_strict(*case),
            )
            for case in cases
        ],
    )


def test_hour_numbers_round_trip_in_any_timezone(spark):
    texts = (
        "0001-01-01 00",
        "1969-12-31 23",
        "2011-03-13 02",
        "2011-11-06 01",
        "9999-12-31 23",
    )
    starts = [datetime.datetime.fromisoformat(text) for text in texts]
    hour_number = times.hour_number(F.col("date"), F.col("hour"))
    actual_df = make_df(
        spark, [(start.date(), start.hour) for start in starts], "date date, hour int"
    ).select(
        times.hour_start(hour_number),
        times.hour_date(hour_number),
        times.hour_of_day(hour_number),
    )
    assert collect_tuples(actual_df) == [
        (start, start.date(), start.hour) for start in starts
    ]


def test_site_ids_are_zero_padded_without_truncation(spark):
    input_codes = [
        ("1", "2", "3"),
        ("045", "0019", "12345"),
        ("é", "", " 7"),
        ("45", None, "3"),
    ]
    site_ids_df = make_df(spark, input_codes, "a string, b string, c string").select(
        codes.site_id(*map(F.col, "abc"))
    )
    assert collect_tuples(site_ids_df) == [
        ("010020003",),
        ("045001912345",),
        ("0é00000 7",),
        (None,),
    ]


@pytest.mark.parametrize(
    ("wanted", "kept"),
    [
        ([19, "019"], ["19", "019", "000019"]),
        (["0", 190], ["0", "000", "190"]),
        ([], []),
    ],
)
def test_codes_are_compared_as_numbers(spark, wanted, kept):
    raw_codes = [
        "19",
        "019",
        "000019",
        "119",
        "190",
        " 19",
        "+19",
        "19.0",
        "0",
        "000",
        "",
        None,
    ]
    df = make_df(spark, [(code,) for code in raw_codes], "code string")
    assert_same_rows(
        df.filter(codes.code_in(F.col("code"), codes.parse_fips(wanted))),
        [(code,) for code in kept],
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a1 ,"\\µ', max_size=6), min_size=2, max_size=6),
        min_size=20,
        max_size=60,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = make_df(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    fields_df = lines_df.select(
        F.transform(csv_text.split_fields(F.col("line")), csv_text.field_text)
    )
    assert collect_tuples(fields_df) == [
        ([field or None for field in record],) for record in records
    ]


def test_long_quoted_field_is_not_split(spark):
    remark = 'a ""b"", ' * 20_000
    fields = csv_text.split_fields(F.col("line"))
    actual_df = make_df(spark, [(f'1,"{remark}",2',)], "line string").select(
        F.size(fields), csv_text.field_text(fields[1])
    )
    assert collect_tuples(actual_df) == [(3, remark.replace('""', '"'))]


def test_only_decimal_numbers_are_parsed(spark):
    valid_numbers = {"1": 1.0, " -2.5 ": -2.5, ".5": 0.5, "7.": 7.0, "1e-3": 0.001}
    expected = valid_numbers | dict.fromkeys(
        ["", "NaN", "nan", "n/a", "Infinity", "7f", "7d", "1,5", "0x1", None]
    )
    df = make_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(collect_tuples(df.select("text", csv_text.field_number(F.col("text")))))
        == expected
    )
