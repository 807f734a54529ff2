"""Tests for ordinal regression and the bounded sample used to train classifiers."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.llm.quality import fit_quality, ordinal_loss
from airshed.llm.queries import quality_grades
from airshed.llm.tables import read_table
from airshed.llm.training import Sample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import make_df

RATINGS_SCHEMA = "doc_id bigint, grade int"


def collect_grades(model, docs_df):
    return [
        row.grading
        for row in collect_sorted_by_id(
            docs_df.select("doc_id", model.grade(F.col("text")).alias("grading"))
        )
    ]


def test_ordinal_loss_matches_cumulative_logit_loss_and_numerical_gradient():
    rng = np.random.default_rng(1)
    params = rng.normal(size=23)
    grades = np.arange(20) % 4
    loss, score_grad, gap_grad = ordinal_loss(params[:20], params[20:], grades)
    cutpoints = np.array(
        [-np.inf, *np.cumsum([params[20], *np.log1p(np.exp(params[21:]))]), np.inf]
    )
    cumulative_probs = 1 / (1 + np.exp(params[:20, None] - cutpoints))
    assert loss == pytest.approx(
        -np.log(np.diff(cumulative_probs)[range(20), grades]).sum()
    )
    perturbed_losses = [
        ordinal_loss(*np.split(params + step, [20]), grades)[0]
        for step in np.eye(23) * 1e-6
    ]
    assert (np.array(perturbed_losses) - loss) / 1e-6 == pytest.approx(
        np.append(score_grad, gap_grad), abs=1e-4
    )


def test_learns_four_grades_and_handles_edge_case_texts(spark):
    rng = random.Random(2)
    # The lower the grade, the more words are uppercased and suffixed with "!!".
    texts = [
        " ".join(
            f"{word.upper()}!!" if rng.random() > doc_id % 4 / 3 else word
            for word in generate_text(rng, 150).split()
        )
        for doc_id in range(400)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, generate_text(rng, 80_000), *EDGE_CASE_TEXTS])
    )
    ratings = [(doc_id, doc_id % 4) for doc_id in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 9),
        (10**6, 1),
        (401, 0),
    ]
    model = fit_quality(docs_df, make_df(spark, ratings, RATINGS_SCHEMA), n_grades=4)
    predictions = collect_grades(model, docs_df)
    assert (
        np.mean(
            [
                round(predictions[doc_id].expected_grade) == doc_id % 4
                for doc_id in range(300, 400)
            ]
        )
        > 0.95
    )
    assert predictions[400].expected_grade > 2.5
    assert predictions[401] == predictions[402] == predictions[403] == (0, [1, 0, 0, 0])
    for expected_grade, tail_probs in predictions:
        assert tail_probs[0] == 1 and tail_probs == sorted(tail_probs, reverse=True)
        assert expected_grade == pytest.approx(sum(tail_probs[1:]))
    selected_df = model.select(
        docs_df.union(docs_df).filter("doc_id BETWEEN 300 AND 303"), min_grade=2
    )
    assert selected_df.columns == docs_df.columns
    assert [row.doc_id for row in collect_sorted_by_id(selected_df)] == [
        302,
        302,
        303,
        303,
    ]


def test_grades_are_equally_likely_without_ratings(spark):
    model = fit_quality(
        documents(spark, []), make_df(spark, [], RATINGS_SCHEMA), n_grades=4
    )
    assert collect_grades(model, documents(spark, ["any text"]))[
        0
    ].at_least == pytest.approx([1, 0.75, 0.5, 0.25], abs=1e-3)
    assert collect_grades(model, documents(spark, [])) == []


def test_sample_respects_limits_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, [f"{doc_id:010}" for doc_id in range(200)] + ["too long " * 100]
    )
    labels_df = docs_df.selectExpr("doc_id", "doc_id AS label")
    assert len(Sample(max_rows=30).collect(docs_df, labels_df)[0]) == 30
    texts, labels = Sample(max_bytes=505).collect(docs_df, labels_df)
    assert [int(text) for text in texts.to_pylist()] == labels.to_pylist() and len(
        texts
    ) == 50
    assert (
        Sample(max_bytes=505).collect(
            docs_df.union(docs_df).repartition(5), labels_df.union(labels_df)
        )[0]
        == texts
    )


def test_held_out_selection_matches_labels(spark, medium_dir):
    rows = (
        quality_grades(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.selected == row.quality for row in rows if row.held_out]) > 0.97
