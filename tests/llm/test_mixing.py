"""Tests for water-filling allocation and fractional-epoch sampling."""

import random
from collections import defaultdict

import pytest

from airshed.llm import mixing
from airshed.llm.mixing import assign_cyclic_weights, plan_mix, repeat_documents
from airshed.llm.queries import source_mix
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import collect_sorted_by_id, with_conflicting_columns
from tests.rows import make_df

DOCUMENTS = "doc_id bigint, text string, source string"
WEIGHTS = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs_df = make_df(
        spark,
        [(0, "", source) for source in ("b", None, "🙂", "B", "￿", "", "b")],
        DOCUMENTS,
    )
    expected = [("", 1.0), ("B", 2.0), ("b", 3.0), ("￿", 1.0), ("🙂", 2.0), (None, 3.0)]
    assert_same_rows(assign_cyclic_weights(docs_df, [1, 2, 3]), expected)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Each source starts with 250 of the 1000 words. Capping the first at 30 pushes the second over its cap of 300,
    # leaving 335 for each of the other two.
    sizes = {"a": 10, "b": 100, None: 200, "d": 690}
    rows = [
        (doc_id, "ten words " * 5, source)
        for source, size in sizes.items()
        for doc_id in range(size, size + size // 10)
    ]
    plan_df = plan_mix(
        make_df(spark, rows, DOCUMENTS),
        make_df(spark, [(source, 1.0) for source in sizes], WEIGHTS),
    )
    totals_df = plan_df.groupBy("source", "source_size", "target").sum("repetitions")
    assert_same_rows(
        totals_df,
        [
            ("a", 10, 30.0, 3),
            ("b", 100, 300.0, 30),
            (None, 200, 335.0, 34),
            ("d", 690, 335.0, 34),
        ],
    )
    assert "Python" not in get_physical_plan(plan_df)


@pytest.mark.parametrize("range_bits", [2, 14])
def test_meets_targets_within_half_a_document_regardless_of_partitioning(
    spark, monkeypatch, range_bits
):
    monkeypatch.setattr(mixing, "_RANGE_BITS", range_bits)
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), rng.choice("aaaabbcdef"))
        for doc_id in range(2000)
    ]
    docs_df = make_df(spark, rows, DOCUMENTS)
    weights_df = make_df(
        spark, zip("abcdef", (1.0, 2.0, 3.0, 1.0, 9.0, 0.5), strict=True), WEIGHTS
    )
    plan_rows = collect_sorted_by_id(plan_mix(docs_df, weights_df))
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        epochs = source_rows[0].target / source_rows[0].source_size
        assert all(abs(row.repetitions - epochs) < 1 for row in source_rows)
        assert (
            abs(
                sum(row.size * row.repetitions for row in source_rows)
                - source_rows[0].target
            )
            <= max(row.size for row in source_rows) / 2
        )
    rerun_rows = collect_sorted_by_id(
        plan_mix(docs_df.repartition(3), weights_df, seed=0 if range_bits == 2 else 1)
    )
    assert (rerun_rows == plan_rows) == (range_bits == 2)


def test_handles_edge_case_rows_and_weights(spark, nothing_is_small):
    rows = [
        (1, None, "empty"),
        (2, "w " * 90_000, "unweighted"),
        (3, "a b", "s"),
        (3, "a b", "s"),
        (None, "c", "s"),
    ]
    weights = [
        ("empty", 1.0),
        ("s", 1.0),
        ("s", 1.0),
        ("s", None),
        ("unweighted", float("nan")),
        ("absent", 5.0),
    ]
    plan_df = plan_mix(
        with_conflicting_columns(make_df(spark, rows, DOCUMENTS)),
        make_df(spark, weights, WEIGHTS),
    )
    mix_df = repeat_documents(plan_df).select(
        "doc_id", "size", "target", "key", "epoch"
    )
    assert_same_rows(
        mix_df,
        [
            (*row, 15.0, "mine", epoch)
            for row in ((3, 2), (3, 2), (None, 1))
            for epoch in (1, 2, 3)
        ],
    )


def test_handles_empty_input(spark):
    empty_df = make_df(spark, [], DOCUMENTS)
    assert plan_mix(empty_df, assign_cyclic_weights(empty_df, [1])).collect() == []


def test_mix_size_matches_corpus_size(spark, medium_dir):
    rows = source_mix(spark, medium_dir).collect()
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(row.size for row in rows), rel=0.02
    )
    assert all(row.taken <= 3 * row.size for row in rows)
