"""Tests for token attribution, checked against offsets from another tokenizer library with the same vocabulary."""

import os
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airshed.llm.queries import sentence_token_counts
from airshed.llm.tables import read_table
from airshed.llm.token_counts import TokenAssignmentRule, TokenCounter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import make_df

DOCS_WITH_SPANS_SCHEMA = (
    "doc_id bigint, text string, parts array<struct<start: int, stop: int>>"
)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.from_file()


@pytest.fixture(scope="module")
def offsets():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def collect_counts(docs_df, counts_col):
    return [
        row.counts
        for row in collect_sorted_by_id(
            docs_df.select("doc_id", counts_col.alias("counts"))
        )
    ]


@pytest.mark.parametrize("rule", TokenAssignmentRule)
def test_assigns_tokens_to_spans_according_to_rule(spark, counter, offsets, rule):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|>  over\n\n",
        *(generate_text(rng, 12) for _ in range(30)),
    ]
    spans = [
        [tuple(sorted(rng.choices(range(len(text or "") + 1), k=2))) for _ in range(4)]
        for text in texts
    ]
    docs_df = with_conflicting_columns(
        make_df(
            spark,
            zip(range(len(texts)), texts, spans, strict=True),
            DOCS_WITH_SPANS_SCHEMA,
        )
    )
    actual = collect_counts(
        docs_df, replace(counter, rule=rule).by_span(F.col("text"), F.col("parts"))
    )
    for text, doc_spans, (n_tokens, n_unassigned, sections) in zip(
        texts, spans, actual, strict=True
    ):
        tokens = [range(*token) for token in offsets(text)]
        anchor_positions = [
            token[int((len(token) - 1) * rule.value)] for token in tokens
        ]
        assert n_tokens == len(tokens)
        assert n_unassigned == sum(
            not any(pos in range(*span) for span in doc_spans)
            for pos in anchor_positions
        )
        for span, section in zip(doc_spans, sections, strict=True):
            n_crossing = sum(
                len({pos in range(*span) for pos in token}) == 2 for token in tokens
            )
            assert section == (
                *span,
                sum(pos in range(*span) for pos in anchor_positions),
                n_crossing,
            )


def test_handles_null_and_invalid_spans(spark, counter):
    spans = [(None, None), (-5, 99), (7, 2), None]
    docs_df = make_df(
        spark,
        [(0, "big house", spans), (1, "big house", None), (1, "big house", None)],
        DOCS_WITH_SPANS_SCHEMA,
    )
    counts_col = counter.by_span(F.col("text"), F.col("parts"))
    full_section = (0, 9, 2, 0)
    assert collect_counts(docs_df, counts_col) == [
        (2, 0, [full_section, full_section, (7, 7, 0, 0), full_section]),
        *[(2, 2, [])] * 2,
    ]
    assert collect_counts(docs_df.limit(0), counts_col) == []


def test_fields_are_encoded_as_one_document(spark, counter):
    fields = [["big ho", "use"], ["é", None, "b"], None, [" " * 1_100_000, "end"]]
    docs_df = make_df(
        spark, enumerate(fields), "doc_id bigint, fields array<string>"
    ).coalesce(1)
    split_word_counts, _, null_counts, whitespace_counts = collect_counts(
        docs_df, counter.by_field(F.col("fields"))
    )
    assert split_word_counts == (2, 0, [(0, 6, 1, 1), (6, 9, 1, 1)])
    assert null_counts == (0, 0, [])
    assert whitespace_counts.n_tokens == 1_100_000
    separated_counts = collect_counts(
        docs_df.filter("doc_id < 2"), counter.by_field(F.col("fields"), separator="\n")
    )[1]
    assert separated_counts == (4, 2, [(0, 1, 1, 0), (2, 2, 0, 0), (3, 4, 1, 0)])


def test_sentence_token_counts_sum_to_document_total(spark, small_dir, offsets):
    doc_rows = collect_sorted_by_id(read_table(spark, small_dir, "documents"))
    for document, row in zip(
        doc_rows,
        collect_sorted_by_id(sentence_token_counts(spark, small_dir)),
        strict=True,
    ):
        assert (
            row.n_tokens
            == len(offsets(document.text))
            == sum(section.n_tokens for section in row.sections)
        )
