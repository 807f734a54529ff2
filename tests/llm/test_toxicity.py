"""Tests for the conditional random field against brute-force enumeration, and for the tagger on held-out texts."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.llm import crf
from airshed.llm.crf import forward_backward, negative_log_likelihood
from airshed.llm.queries import toxicity_scores
from airshed.llm.tables import read_table
from airshed.llm.toxicity import THRESHOLD, fit_on_documents, fit_on_spans
from airshed.llm.training import Sample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults.
INSULTS = ["grumblewick", "blörfnagel", "zonkhead"]


def collect_predictions(model, docs_df):
    return [
        row.verdict
        for row in collect_sorted_by_id(
            docs_df.select("doc_id", model.assess(F.col("text")).alias("verdict"))
        )
    ]


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    sequences = [rng.normal(0, 2, length) for length in (1, 7, 2, 8, 3)]
    transition = 1.3
    tag_marginals = []
    pair_marginals = []
    log_partition = 0
    for emissions in sequences:
        tag_sequences = np.array(list(itertools.product((0, 1), repeat=len(emissions))))
        pairs = np.pad(tag_sequences[:, 1:] * tag_sequences[:, :-1], ((0, 0), (1, 0)))
        weights = np.exp(tag_sequences @ emissions + transition * pairs.sum(axis=1))
        tag_marginals += list(weights @ tag_sequences / weights.sum())
        pair_marginals += list(weights @ pairs / weights.sum())
        log_partition += np.log(weights.sum())
    has_previous = np.concatenate(
        [np.arange(len(sequence)) > 0 for sequence in sequences]
    )
    actual = forward_backward(np.concatenate(sequences), transition, has_previous)
    assert actual.tagged == pytest.approx(
        tag_marginals
    ) and actual.continued == pytest.approx(pair_marginals)
    assert actual.log_partition.sum() == pytest.approx(log_partition)


def test_forward_backward_is_stable_for_long_sequence_with_extreme_emissions():
    emissions = np.random.default_rng(2).choice([-500.0, 500.0], 300_000)
    tag_marginals = forward_backward(
        emissions, 5.0, np.arange(len(emissions)) > 0
    ).tagged
    assert np.allclose(tag_marginals, emissions > 0)


def test_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    params = rng.normal(size=13)
    has_previous = np.arange(12) % 6 > 0
    fixed_args = has_previous, rng.random(12) < 0.5, np.repeat([1.0, 3.0], 6)
    loss, emission_grad, transition_grad = negative_log_likelihood(
        params[:-1], params[-1], *fixed_args
    )
    perturbed_losses = [
        negative_log_likelihood(perturbed[:-1], perturbed[-1], *fixed_args)[0]
        for perturbed in params + np.eye(13) * 1e-6
    ]
    assert (np.array(perturbed_losses) - loss) / 1e-6 == pytest.approx(
        [*emission_grad, transition_grad], abs=1e-4
    )


def test_learns_context_dependent_spans_from_annotations(spark):
    rng = random.Random(4)
    texts, annotations = [], [(None, []), (0, None)]
    for doc_id in range(200):
        # "face" is toxic only when it follows an insult.
        prefix = f"{generate_text(rng, 30)} face {generate_text(rng, 5)} "
        insult = f"{rng.choice(INSULTS)} face"
        is_toxic = doc_id % 3 == 0
        texts.append(f"{prefix}{insult * is_toxic} {generate_text(rng, 10)}")
        annotations.append(
            (
                doc_id,
                [(len(prefix), len(prefix) + len(insult))] * is_toxic + [(None, 5)],
            )
        )
    annotations_df = make_df(
        spark, annotations, "doc_id bigint, spans array<struct<start: int, stop: int>>"
    )
    text = "🙂 Né face ta, «Blörfnagel FACE» re ol ZONKHEAD"
    _, prediction = collect_predictions(
        fit_on_spans(documents(spark, texts), annotations_df),
        documents(spark, ["é", text]).coalesce(1),
    )
    assert [text[span.start : span.stop] for span in prediction.spans] == [
        "«Blörfnagel FACE»",
        "ZONKHEAD",
    ]
    assert prediction.score > 0.9 and 2 < prediction.toxic_words < 4


def test_learns_toxic_words_from_document_labels_despite_near_duplicates(spark):
    rng = random.Random(5)
    texts = [
        f"{generate_text(rng, 40)} {rng.choice(INSULTS) * (doc_id % 5 == 0)} {generate_text(rng, 40)}"
        for doc_id in range(300)
    ]
    near_duplicates = [
        f"{texts[0]} innocent bystander {generate_text(rng, 2)}" for _ in range(40)
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(340)
    ] + [(340, 0), (341, 1), (342, None), (None, 1)]
    model = fit_on_documents(
        documents(spark, [*texts, *near_duplicates, *EDGE_CASE_TEXTS]),
        make_df(spark, labels * 2, LABELS_SCHEMA),
    )
    toxic_texts = [f"{generate_text(rng, 50)} {insult}s" for insult in INSULTS]
    clean_texts = [*EDGE_CASE_TEXTS, "innocent bystander", generate_text(rng, 300_000)]
    docs_df = with_conflicting_columns(documents(spark, toxic_texts + clean_texts))
    predictions = collect_predictions(model, docs_df)
    assert [len(prediction.spans) for prediction in predictions] == [1] * len(
        toxic_texts
    ) + [0] * len(clean_texts)
    filtered_df = model.drop_toxic(docs_df.union(docs_df))
    assert filtered_df.columns == docs_df.columns
    assert [row.text for row in collect_sorted_by_id(filtered_df)[::2]] == clean_texts


@pytest.mark.parametrize(
    ("bound", "n_words"), [(None, 160_000), (500, pytest.approx(8000, rel=0.2))]
)
def test_sample_limits_non_toxic_passages(spark, monkeypatch, bound, n_words):
    training_sizes = set()

    def spy_likelihood(emissions, *args):
        training_sizes.add(len(emissions))
        return negative_log_likelihood(emissions, *args)

    monkeypatch.setattr(crf, "negative_log_likelihood", spy_likelihood)
    docs_df = documents(spark, ["word " * 160_000])
    labels_df = make_df(spark, [(0, 0)], LABELS_SCHEMA)
    fit_on_documents(docs_df, labels_df, Sample(max_plain_passages=bound))
    assert list(training_sizes) == [n_words]


def test_predicts_non_toxic_without_labels(spark):
    model = fit_on_documents(documents(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert all(
        0 < prediction.score < THRESHOLD
        for prediction in collect_predictions(model, documents(spark, [None, *INSULTS]))
    )
    assert collect_predictions(model, documents(spark, [])) == []


def test_held_out_predictions_match_labels(spark, medium_dir):
    rows = (
        toxicity_scores(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    for label, min_recall in ((0, 0.98), (1, 0.85)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.toxic == label
                ]
            )
            > min_recall
        )
