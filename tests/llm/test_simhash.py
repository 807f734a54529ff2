"""Tests for SimHash fingerprints and the pigeonhole search, checked against an all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from airshed.llm import pigeonhole
from airshed.llm.queries import near_duplicates
from airshed.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups
from airshed.llm.tables import read_table
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.rows import make_df


def plain_fingerprint(text: str | None) -> int:
    words = words_of(text)
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ):
        labels = next_labels
    return labels.tolist()


def hamming_distances(codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes[:, None] ^ codes)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "a b c d",
        "a a a a a b",
        generate_text(random.Random(1), 70_000),
    ]
    rows = collect_sorted_by_id(
        documents(spark, texts).select(
            "doc_id", fingerprint(F.col("text")).alias("code")
        )
    )
    assert [row.code % 2**64 for row in rows] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(
    ("max_distance", "crowd", "n_parts"),
    [(0, 256, 1), (1, 5, 2), (2, 10**6, 3), (2, 20, 2), (3, 40, 4)],
)
def test_hamming_links_yield_same_components_as_all_pairs(
    spark, monkeypatch, max_distance, crowd, n_parts
):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    # Skew the data by clustering a third of the codes around one centre.
    base_codes = centres * 8 + centres[2:3] * 250
    perturbed_codes = (
        code ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for code in base_codes
    )
    codes = np.array(sorted(set(perturbed_codes)), np.uint64)
    monkeypatch.setattr(pigeonhole, "_part_count", lambda *_: n_parts)
    signed_codes = codes.view(np.int64).tolist()
    links_df = pigeonhole.hamming_links(
        make_df(spark, zip(signed_codes), "code bigint"), max_distance, crowd
    )
    is_linked = np.zeros((len(codes),) * 2, bool)
    is_close = hamming_distances(codes) <= max_distance
    for source, target in collect_tuples(links_df):
        is_linked[signed_codes.index(source), signed_codes.index(target)] = True
    assert not (is_linked & ~is_close).any()
    assert label_connected_components(
        is_linked | is_linked.T
    ) == label_connected_components(is_close)


def test_thresholds_minimize_cost_under_sum_constraint():
    costs = np.pad(
        np.random.default_rng(3).lognormal(0, 2, (3, 3, 50)), ((0, 0), (1, 0), (0, 0))
    ).cumsum(axis=1)
    thresholds, total_costs = pigeonhole.allocate_thresholds(costs, max_distance=3)
    allocations = [
        allocation
        for allocation in itertools.product(range(4), repeat=3)
        if sum(allocation) == 4
    ]
    for code in range(50):
        best = min(
            allocations, key=lambda allocation: costs[range(3), allocation, code].sum()
        )
        assert tuple(thresholds[code] + 1) == best
        assert total_costs[code] == pytest.approx(costs[range(3), best, code].sum())


def test_groups_correlated_bits_together():
    rng = np.random.default_rng(4)
    group_by_bit = rng.permutation(64) % 4
    signs = np.sign(
        rng.normal(size=(2000, 4))[:, group_by_bit] + rng.normal(size=(2000, 64))
    )
    assert [
        len(set(group_by_bit[part]))
        for part in pigeonhole.group_bits(signs.T @ signs, 4)
    ] == [1] * 4


def test_near_duplicate_groups_match_all_pairs_reference(spark, medium_dir):
    rows = collect_sorted_by_id(read_table(spark, medium_dir, "documents"))
    codes = [plain_fingerprint(row.text) for row in rows]
    component_labels = label_connected_components(
        hamming_distances(np.array(codes, np.uint64)) <= 2
    )
    expected = [
        (row.doc_id, f"{code:016x}", rows[label].doc_id, component_labels.count(label))
        for row, code, label in zip(rows, codes, component_labels, strict=True)
    ]
    assert_same_rows(near_duplicates(spark, medium_dir), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(random.Random(5), 20_000)
    other_text = "something else entirely"
    rows = [
        (7, long_text),
        (3, f"{long_text} ta"),
        (None, long_text),
        (8, other_text),
        (8, other_text),
        (5, ""),
        (4, None),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "key"),
        [(*rows[i], "mine") for i in (1, 3, 6, 7)],
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
