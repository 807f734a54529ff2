"""Tests for winnowing-based decontamination, checked against a brute-force n-gram search."""

import random

import pytest
from pyspark.sql import functions as F

from airshed.llm.decontamination import mark_contamination, winnow
from airshed.llm.queries import benchmark_contamination
from airshed.llm.text import lower_words
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
    words_of,
)
from tests.rows import make_df

ITEMS_SCHEMA = "item_id bigint, text string"
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_search(
    text: str | None, items: list[tuple], window: int
) -> tuple[set[int], list[int]]:
    words = words_of(text, TERM_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words_of(text, TERM_PATTERN)) for item_id, text in items
    ):
        n = min(window, len(item_words))
        ngrams = {
            tuple(item_words[pos : pos + n])
            for pos in range(len(item_words) - n + 1)
            if n
        }
        for pos in range(len(words)):
            if tuple(words[pos : pos + n]) in ngrams:
                hit_positions.update(range(pos, pos + n))
                matched_ids.add(item_id)
    return hit_positions, sorted(matched_ids - {None})


def assert_matches_reference_search(
    spark, texts: list[str | None], items: list[tuple], window: int = 13
) -> None:
    marked_df = mark_contamination(
        with_conflicting_columns(documents(spark, texts)),
        make_df(spark, items, ITEMS_SCHEMA),
        window,
    )
    assert "Python" not in get_physical_plan(marked_df)
    for text, row in zip(texts, collect_sorted_by_id(marked_df), strict=True):
        hit_positions, matched_ids = reference_search(text, items, window)
        assert {
            pos for start, stop in row.spans for pos in range(start, stop)
        } == hit_positions
        assert (row.n_words, row.n_hit, row.item_ids, row.key) == (
            len(words_of(text, TERM_PATTERN)),
            len(hit_positions),
            matched_ids,
            "mine",
        )
        assert row.contaminated == (0 < row.n_words <= 20 * len(hit_positions))


def test_finds_items_of_any_length_at_any_offset(spark):
    rng = random.Random(1)
    items = [
        (n, " ".join(f"w{rng.randrange(10**6)}" for _ in range(n)))
        for n in range(1, 30)
    ]
    texts = []
    for _, item in items * 6:
        start = rng.choice((0, 0, 1, 5))
        excerpt = item.upper().split()[start : start + rng.choice((12, 13, 14, 40))]
        parts = (
            generate_text(rng, rng.randrange(9)),
            "-, ".join(excerpt),
            generate_text(rng, rng.choice((0, 400))),
        )
        texts.append(" ".join(parts))
    assert_matches_reference_search(spark, texts, items)


@pytest.mark.parametrize("window", [5, 13])
def test_handles_hash_ties_in_two_word_vocabulary(spark, nothing_is_small, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", [5, 1], k=rng.randint(3, 50))) for _ in range(50)
    ]
    assert_matches_reference_search(
        spark, texts[:40], list(enumerate(texts[40:])), window
    )


def test_handles_edge_case_texts_and_items(spark):
    long_text = generate_text(random.Random(2), 40_000)
    items = [
        (1, None),
        (2, "?!"),
        (3, "école"),
        (4, "École"),
        (4, "one"),
        (None, "naïve 日本語"),
        (5, long_text[-200:]),
    ]
    borderline_texts = ["one" + " x" * 19, "one" + " x" * 20]
    assert_matches_reference_search(
        spark,
        [*EDGE_CASE_TEXTS, long_text, "one x " * 30_000, *borderline_texts],
        items * 2,
    )


def test_handles_duplicate_ids_null_ids_and_empty_tables(spark):
    docs_df = make_df(
        spark,
        [(1, "a b"), (1, "a b"), (1, "b a"), (None, "c a b")],
        "doc_id bigint, text string",
    )
    items_df = make_df(spark, [(9, "a b")], ITEMS_SCHEMA)
    empty_items_df = make_df(spark, [], ITEMS_SCHEMA)
    marked_df = mark_contamination(docs_df, items_df).select("doc_id", "n_hit")
    assert_same_rows(marked_df, [(1, 2), (1, 2), (1, 0), (None, 2)])
    assert [
        row.contaminated
        for row in mark_contamination(docs_df, empty_items_df).collect()
    ] == [False] * 4
    assert mark_contamination(documents(spark, []), items_df).collect() == []


def test_winnowing_selects_few_ngrams_with_bounded_gaps(spark):
    docs_df = documents(spark, [generate_text(random.Random(3), 3000)])
    (positions,) = docs_df.select(
        winnow(lower_words(F.col("text")), 13).position
    ).first()
    assert len(positions) < 1000
    assert (
        max(
            next_pos - prev_pos
            for prev_pos, next_pos in zip(
                [-1, *positions], [*positions, 2993], strict=True
            )
        )
        <= 6
    )


def test_benchmark_contamination_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        benchmark_contamination(spark, medium_dir),
        run_reference_sql("benchmark_contamination", medium_dir),
    )
