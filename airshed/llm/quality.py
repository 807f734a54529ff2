"""Text quality grading with cumulative link ordinal regression.

Each text gets one score, the mean weight of its hashed word features. Ordered thresholds map the score to grades:
``P(grade >= g) = sigmoid(score - threshold[g])`` (McCullagh, "Regression Models for Ordinal Data", 1980). All grades
share the weights, so rare grades benefit from the other grades' data and tail probabilities are always monotonic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import (
    TokenBatch,
    hash_to_buckets,
    hash_strings,
    offsets_to_segment_ids,
    segment_sums,
    make_text_udf,
    to_tokens,
)
from airshed.llm.training import Sample, minimize, sigmoid

_HASH_BITS = 18
_N_REPETITION_FEATURES = 2
_LONG_WORD_LENGTH = 20
_GRADE_TYPE = pa.struct(
    [("expected_grade", pa.float64()), ("at_least", pa.list_(pa.float64()))]
)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def grade(self, text: Column) -> Column:
        """Return a struct of ``expected_grade`` and ``at_least``, where ``at_least[g]`` is ``P(grade >= g)``.

        The full text is scored. Null texts and texts with no words get the lowest grade with probability 1.
        """
        return make_text_udf(self._grades, _GRADE_TYPE)(text)

    def select(
        self, documents: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to rows whose ``text`` reaches ``min_grade`` with at least ``min_probability``."""
        return documents.filter(
            self.grade(F.col("text")).at_least[min_grade] >= min_probability
        )

    def _grades(self, texts: pa.Array) -> pa.Array:
        features = _Features(texts)
        tail_probs = sigmoid(
            features.scores(self.weights)[:, None] - np.append(-np.inf, self.thresholds)
        )
        tail_probs[features.is_blank, 1:] = 0
        at_least = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * tail_probs.shape[1], tail_probs.ravel()
        )
        return pa.StructArray.from_arrays(
            [tail_probs[:, 1:].sum(axis=1), at_least], fields=list(_GRADE_TYPE)
        )


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    sample: Sample = Sample(max_rows=5000, max_bytes=8 * 2**20),
    l2_penalty: float = 0.003,
) -> QualityModel:
    """Fit a model to a bounded ``sample`` of ``ratings`` (``doc_id``, and ``grade`` from 0 to ``n_grades - 1``).

    Null and out-of-range grades are skipped. One empty-text example is added per grade so that the thresholds stay
    finite if a grade never occurs. With no ratings, all grades are equally likely.
    """
    if n_grades < 2:
        raise ValueError("There must be at least two grades")
    valid_ratings = ratings.filter(F.col("grade").between(0, n_grades - 1)).selectExpr(
        "doc_id", "int(grade) AS label"
    )
    texts, labels = sample.collect(documents, valid_ratings)
    features = _Features(
        pa.concat_arrays([texts, pa.array([""] * n_grades, texts.type)])
    )
    grades = np.append(labels.to_numpy(), np.arange(n_grades))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        gaps, weights = np.split(parameters, [n_grades - 1])
        loss, score_grad, gap_grad = ordinal_loss(
            features.scores(weights), gaps, grades
        )
        weight_grad = features.gradient(score_grad) + l2_penalty * weights
        return loss + l2_penalty * np.square(weights).sum() / 2, np.append(
            gap_grad, weight_grad
        )

    initial_parameters = np.zeros(n_grades - 1 + 2**_HASH_BITS + _N_REPETITION_FEATURES)
    gaps, weights = np.split(minimize(objective, initial_parameters), [n_grades - 1])
    return QualityModel(weights.astype(np.float32), _gaps_to_thresholds(gaps))


def ordinal_loss(
    scores: np.ndarray, gaps: np.ndarray, grades: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``grades`` and its gradients w.r.t. the scores and threshold gaps."""
    cutpoints = np.concatenate(([-np.inf], _gaps_to_thresholds(gaps), [np.inf]))
    below = cutpoints[grades] - scores
    above = scores - cutpoints[grades + 1]
    width = np.diff(cutpoints)[grades]
    # Factor the difference of two sigmoids into three terms to avoid catastrophic cancellation.
    width_term = -np.expm1(-width)
    loss = np.logaddexp(0, below) + np.logaddexp(0, above) - np.log(width_term)
    lower_grad = sigmoid(below) + (1 - width_term) / width_term
    upper_grad = -sigmoid(above) - (1 - width_term) / width_term
    cutpoint_grad = (
        np.bincount(grades, lower_grad, len(cutpoints))
        + np.bincount(grades + 1, upper_grad, len(cutpoints))
    )[1:-1]
    gap_grad = cutpoint_grad[::-1].cumsum()[::-1] * np.append(1, sigmoid(gaps[1:]))
    return loss.sum(), -(lower_grad + upper_grad), gap_grad


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    """Map unconstrained gaps to increasing thresholds: the first is used as is, and the rest add softplus steps."""
    return np.append(gaps[0], np.logaddexp(0, gaps[1:])).cumsum()


class _Features:
    """Implicit feature matrix for a batch of texts, mapping weights linearly to scores.

    Word-level features are the word itself, its suffix and its shape. Text-level features measure repetition.
    """

    def __init__(self, texts: pa.Array):
        self._tokens = to_tokens(pc.ascii_split_whitespace(texts))
        self.is_blank = np.diff(self._tokens.bounds) == 0
        self._n_words = np.maximum(np.diff(self._tokens.bounds), 1)
        words = self._tokens.vocabulary
        feature_hashes = (
            hash_strings(words),
            hash_strings(pc.utf8_slice_codeunits(words, -2)),
            _word_shapes(words),
        )
        self._places = np.stack(
            [
                hash_to_buckets(hashes, _HASH_BITS, salt)
                for salt, hashes in enumerate(feature_hashes)
            ]
        )
        self._repeats = _repeats(self._tokens)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        word_scores = weights[self._places].sum(axis=0)
        repetition_scores = (
            self._repeats * weights[-_N_REPETITION_FEATURES:, None]
        ).sum(axis=0)
        return (
            segment_sums(word_scores.take(self._tokens.ids), self._tokens.bounds)
            + repetition_scores
        ) / self._n_words

    def gradient(self, score_grad: np.ndarray) -> np.ndarray:
        scaled_grad = score_grad / self._n_words
        word_grad = np.bincount(
            self._tokens.ids, np.repeat(scaled_grad, np.diff(self._tokens.bounds))
        )
        bucket_grad = np.bincount(
            self._places.ravel(), np.tile(word_grad, len(self._places)), 2**_HASH_BITS
        )
        return np.append(bucket_grad, (self._repeats * scaled_grad).sum(axis=1))


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Pack each word's length, case and character classes into one integer."""
    shapes = np.minimum(pc.utf8_length(words).to_numpy(), _LONG_WORD_LENGTH).astype(
        np.uint64
    )
    for predicate in (
        "utf8_is_alpha",
        "utf8_is_digit",
        "utf8_is_lower",
        "utf8_is_upper",
    ):
        shapes = shapes << 1 | pc.call_function(predicate, [words]).to_numpy(
            zero_copy_only=False
        )
    return shapes


def _repeats(tokens: TokenBatch) -> np.ndarray:
    """Count the consecutive duplicate words and the repeated bigrams in each text."""
    text_ids = offsets_to_segment_ids(tokens.bounds)
    n_texts = len(tokens.bounds) - 1
    base = len(tokens.vocabulary) + 1
    same_text = text_ids[1:] == text_ids[:-1]
    text_ids = text_ids[1:][same_text]
    prev_ids = tokens.ids[:-1][same_text]
    next_ids = tokens.ids[1:][same_text]
    bigrams = np.sort((text_ids * base + prev_ids) * base + next_ids)
    repeat_text_ids = (
        text_ids[prev_ids == next_ids],
        text_ids[1:][bigrams[1:] == bigrams[:-1]],
    )
    return np.stack([np.bincount(ids, minlength=n_texts) for ids in repeat_text_ids])
