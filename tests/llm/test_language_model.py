"""Tests for the context-mixing model and its unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.llm import context_counts
from airshed.llm.context_counts import LEAD, ORDERS
from airshed.llm.context_mixing import _predict, train_mixer
from airshed.llm.language_model import score_documents
from airshed.llm.queries import language_model_scores
from tests.comparison import assert_same_rows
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


def test_baseline_matches_reference_counts_regardless_of_broadcast_limit(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        *(generate_text(rng, 30) for _ in range(20)),
    ]
    tokenized_docs = [[*words_of(text), None] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in enumerate(tokenized_docs)
        if doc_id % 4
        for token in tokens
    )
    n_train_tokens = counts.total()
    vocab_size = len(counts)
    expected = [
        (
            doc_id,
            doc_id % 4 == 0,
            len(tokens),
            sum(token in counts for token in tokens),
            n_train_tokens,
        )
        + (
            math.fsum(
                math.log10((counts[token] + 1) / (n_train_tokens + vocab_size + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in enumerate(tokenized_docs)
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    docs_df = docs_df.union(docs_df.filter("doc_id = 4"))
    joined_rows, broadcast_rows = (
        collect_sorted_by_id(
            score_documents(docs_df, F.col("doc_id") % 4 > 0, 14, limit)
        )
        for limit in (5, 10**6)
    )
    assert_same_rows([row[:6] for row in joined_rows], [*expected, expected[4]])
    assert [row.score for row in joined_rows] == pytest.approx(
        [row.score for row in broadcast_rows], rel=1e-6
    )
    for row in joined_rows:
        n_bytes = len(" ".join([*words_of(texts[row.doc_id]), "\n "]).encode())
        assert -math.inf < row.score < 0
        assert row.bits_per_byte == pytest.approx(-row.score / math.log10(2) / n_bytes)


def test_next_byte_probabilities_sum_to_one(spark):
    word_counts = Counter(generate_text(random.Random(2), 5000).encode().split())
    pieces_df = make_df(
        spark,
        [(b"  %b " % word, n) for word, n in word_counts.items()],
        "piece binary, weight bigint",
    )
    model = train_mixer(pieces_df, table_bits=14)
    candidates = [
        (prefix, prefix + bytes([byte]))
        for prefix in (b"  ta", b"  zz")
        for byte in range(256)
    ]
    code_lengths_df = model.with_code_lengths(
        make_df(spark, candidates, "lead binary, piece binary")
    )
    totals = (
        code_lengths_df.groupBy("lead")
        .agg(F.sum(F.pow(F.lit(2), -F.col("bits"))))
        .collect()
    )
    assert [total for _, total in totals] == pytest.approx([1, 1], abs=1e-4)


def test_unseen_contexts_do_not_use_counts_of_other_contexts(spark):
    # These synthetic words share only their first context with the training text, and have the same prefix there.
    texts = [generate_text(random.Random(4), 5000), "##0123456789", "##9753186420"]
    _, first_row, second_row = collect_sorted_by_id(
        score_documents(documents(spark, texts), F.col("doc_id") == 0, table_bits=10)
    )
    assert first_row.score == pytest.approx(second_row.score, rel=1e-6)


@pytest.mark.parametrize("table_bits", [0, 12])
def test_code_lengths_match_reference_counts_regardless_of_broadcast_size(
    spark, monkeypatch, table_bits
):
    monkeypatch.setattr(context_counts, "_EVENTS_PER_BUCKET", 100)
    words = [
        b"  %b " % word
        for word in generate_text(random.Random(5), 3000).encode().split()
    ]
    weights = Counter(words[:200]) + Counter({b"  common ": 10**7, bytes(20): 2})

    def get_count_keys(piece: bytes) -> list[tuple]:
        padded = piece[:1] * max(ORDERS) + piece
        positions = range(max(ORDERS) + LEAD, max(ORDERS) + len(piece))
        return [
            (padded[pos - order : pos], bit, padded[pos] >> 7 - bit)
            for order in ORDERS
            for bit in range(8)
            for pos in positions
        ]

    counts = Counter()
    for piece, weight in weights.items():
        for key in get_count_keys(piece):
            counts[key] += weight
    model = train_mixer(
        make_df(spark, list(weights.items()), "piece binary, weight bigint"), table_bits
    )
    input_rows = [(piece,) for piece in [*words, *weights, b"lead"]]
    rows = model.with_code_lengths(make_df(spark, input_rows, "piece binary")).collect()
    assert len(rows) == len(input_rows) and model.counts.n_buckets > 1
    for piece, bits in set(rows):
        bit_counts = [
            [
                counts[context, bit, bit_prefix ^ flip]
                for context, bit, bit_prefix in get_count_keys(piece)
            ]
            for flip in (0, 1)
        ]
        logits = _predict(
            np.float32(bit_counts).reshape(2, len(ORDERS), 8, -1), model.parameters
        ).logits
        assert bits == pytest.approx(
            np.log1p(np.exp(-logits)).sum() / np.log(2), rel=1e-4
        )


def test_scores_depend_on_word_order_and_spelling_without_held_out_leakage(spark):
    rng = random.Random(3)
    phrases = ["black cat", "green tree", "warm rain", "open door", "slow music"]
    training_texts = [" ".join(rng.choices(phrases, k=60)) for _ in range(30)]
    typical_text = " ".join(rng.choices(phrases, k=100))
    shuffled_text = " ".join(rng.sample(typical_text.split(), 200))

    def score_held_out(*held_out: str) -> list[float]:
        scored_df = score_documents(
            documents(spark, [*training_texts, *held_out]),
            F.col("doc_id") < 30,
            table_bits=14,
        )
        return [row.score for row in collect_sorted_by_id(scored_df)[30:]]

    typical_score, shuffled_score, reversed_score = score_held_out(
        typical_text, shuffled_text, typical_text[::-1]
    )
    assert 1.5 * typical_score > shuffled_score > reversed_score
    assert score_held_out(typical_text[::-1], *[typical_text[::-1]] * 50)[
        0
    ] == pytest.approx(reversed_score, rel=1e-6)


def test_untrained_model_uses_eight_bits_per_byte(spark):
    (row,) = score_documents(
        documents(spark, ["Any text"]), F.lit(None).cast("boolean"), table_bits=10
    ).collect()
    assert (row.held_out, row.n_known, row.train_tokens, row.base_score) == (
        True,
        0,
        0,
        0,
    )
    assert row.bits_per_byte == pytest.approx(8)
    assert (
        score_documents(documents(spark, []), F.lit(True), table_bits=10).collect()
        == []
    )


def test_model_compresses_corpus_nearly_as_well_as_unigram_baseline(spark, medium_dir):
    rows = language_model_scores(spark, medium_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows], run_reference_sql("unigram_baseline", medium_dir)
    )
    held_out_totals = np.array(
        [(row.score, row.base_score) for row in rows if row.held_out]
    ).sum(axis=0)
    assert held_out_totals[0] > 1.08 * held_out_totals[1]
