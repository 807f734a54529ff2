"""Tests for bottom-k sketches, checked against exact shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from airshed.llm.sketches import BottomK, to_hex
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.rows import make_df


def shingles(text: str | None) -> set[tuple]:
    words = words_of(text)
    return {
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))
    }


def compute_exact_similarity(
    text: str | None, other_text: str | None
) -> tuple[float, float, int]:
    a, b = shingles(text), shingles(other_text)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def estimate_similarity(spark, sketcher: BottomK, pairs: list[tuple]) -> list[tuple]:
    pairs_df = make_df(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id bigint, a string, b string",
    )
    sketches_df = pairs_df.withColumns(
        {name: sketcher.sketch(F.col(name)) for name in "ab"}
    )
    a = F.col("a")
    b = F.col("b")
    estimates = (
        sketcher.resemblance(a, b),
        sketcher.containment(a, b),
        sketcher.distinct_shingles(a),
    )
    return [
        row[1:]
        for row in collect_sorted_by_id(sketches_df.select("doc_id", *estimates))
    ]


def test_estimates_are_exact_for_short_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e f g",
        "A b  c d e f\nh",
        "a b c d e " * 9,
        "e d c b a",
        "a b",
        "b a",
    ]
    pairs = [(text, other_text) for text in texts for other_text in texts]
    assert estimate_similarity(spark, BottomK(), pairs) == [
        pytest.approx(compute_exact_similarity(*pair)) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    words = generate_text(random.Random(1), 100_000).split()
    pairs = [
        (" ".join(words[:40_000]), " ".join(words[start:]))
        for start in (0, 10_000, 30_000, 50_000)
    ]
    for pair, estimates in zip(
        pairs, estimate_similarity(spark, BottomK(k=1024), pairs), strict=True
    ):
        assert estimates[:2] == pytest.approx(
            compute_exact_similarity(*pair)[:2], abs=0.05
        )
        assert estimates[2] == pytest.approx(
            compute_exact_similarity(*pair)[2], rel=0.1
        )
    assert (
        estimate_similarity(spark, BottomK(k=4), [("too short to tell", pairs[0][1])])[
            0
        ][1]
        is None
    )


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(random.Random(2), 3000).split()
    sketcher = BottomK(k=32)
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 3000, 100)
    ] * 2 + [(None, "a"), (2, None)]
    full_texts_df = make_df(
        spark, [(1, " ".join(words)), (None, "a"), (2, "")], "hash bigint, text string"
    )
    sketch = sketcher.sketch(F.col("text"))
    chunks_df = with_conflicting_columns(
        make_df(spark, chunks, "hash bigint, text string")
    ).withColumn("sketch", sketch)
    merged_df = sketcher.merge_groups(chunks_df, ["hash"])
    assert "Partial" in get_physical_plan(merged_df)
    assert_same_rows(merged_df, full_texts_df.select("hash", sketch))
    assert sketcher.merge_groups(chunks_df.limit(0), ["hash"]).collect() == []


def test_pairwise_merge_matches_full_text_sketch(spark):
    words = generate_text(random.Random(3), 200).split()
    sketcher = BottomK(k=16)
    texts_df = make_df(
        spark,
        [tuple(map(" ".join, (words[:54], words[50:], words)))],
        "a string, b string, whole string",
    )
    a, b, full_sketch = (sketcher.sketch(F.col(name)) for name in texts_df.columns)
    assert texts_df.select(sketcher.merge(a, b) == full_sketch).first()[0]


def test_formats_sketches_as_comma_separated_hex(spark):
    sketches_df = documents(spark, [None, "a b c d e f"]).withColumn(
        "sketch", BottomK().sketch(F.col("text"))
    )
    for sketch, hex_string in sketches_df.select(
        "sketch", to_hex(F.col("sketch"))
    ).collect():
        assert hex_string == ",".join(f"{value:X}" for value in sketch)
