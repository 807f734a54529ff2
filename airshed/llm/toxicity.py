"""Toxic span tagging with a linear-chain conditional random field (CRF), and document scoring from its marginals.

The CRF is trained on word-level tags. When only document-level labels are available, the tags are derived first: a word
in a toxic document is tagged if the word or its stem is significantly overrepresented in toxic documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm import crf
from airshed.llm.batches import (
    hash_to_buckets,
    hash_strings,
    get_bytes_and_offsets,
    segment_sums,
    iter_slices,
    make_text_udf,
)
from airshed.llm.training import Sample, minimize, sigmoid

THRESHOLD = 0.3

_HASH_BITS = 21
_SLICE_BYTES = 2**20
_STEM_BYTES = (4, 5, 6, 7)
_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte > 127 for byte in range(256)])
_OTHER_PUNCTUATION = "¡¿«»‘’‚“”„–—… "
_PASSAGE_WORDS = 16
_MIN_KEYWORD_PRECISION = 0.6
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Prior log odds of toxicity for a word and for a document.
_WORD_PRIOR, _DOCUMENT_PRIOR = -8.0, -3.0
_SPAN_TYPE = pa.struct(
    [("start", pa.int64()), ("stop", pa.int64()), ("probability", pa.float64())]
)
_PREDICTION_TYPE = pa.struct(
    [
        ("score", pa.float64()),
        ("toxic_words", pa.float64()),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


@dataclass(frozen=True)
class Tagger:
    """A CRF with one weight per hashed word feature and a transition weight for continuing a span."""

    weights: np.ndarray
    bias: float
    transition: float

    def marginals(self, words: "_Words") -> np.ndarray:
        emissions = (self.weights[words.features].sum(axis=0) + self.bias).take(
            words.ids
        )
        return crf.forward_backward(emissions, self.transition, words.follows).tagged


@dataclass(frozen=True)
class ToxicityModel:
    """A tagger plus the logistic link weights that map its summed marginals to a document score."""

    tagger: Tagger
    link: np.ndarray

    def assess(self, text: Column) -> Column:
        """Return a struct of the document ``score`` (0 to 1), the expected number of ``toxic_words``, and ``spans``.

        A span is a run of words with toxicity probability above 0.5. It has zero-based ``start`` and ``stop`` character
        offsets and the mean ``probability`` of its words. Null text or text without words has no spans and scores as
        non-toxic.
        """
        return make_text_udf(self._verdicts, _PREDICTION_TYPE, _SLICE_BYTES)(text)

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows whose ``text`` scores below the threshold, unchanged."""
        return documents.filter(self.assess(F.col("text")).score < threshold)

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        words = _Words(texts)
        marginals = self.tagger.marginals(words)
        scores = sigmoid(
            _DOCUMENT_PRIOR + _document_features(marginals, words.bounds) @ self.link
        )
        columns = [
            scores,
            segment_sums(marginals, words.bounds),
            _extract_spans(words, marginals),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))


def fit_on_spans(
    documents: DataFrame, annotations: DataFrame, sample: Sample = Sample()
) -> ToxicityModel:
    """Fit a model on a bounded ``sample`` of ``annotations`` (``doc_id``, and ``spans`` with ``start`` and ``stop``).

    Words that overlap a span are labelled toxic, as are their documents. A null array is treated as unannotated, an
    empty array marks a non-toxic document, and spans with a null bound are ignored.
    """
    valid_spans = F.filter("spans", lambda span: span.start < span.stop)
    texts, spans = sample.collect(
        documents, annotations.select("doc_id", valid_spans.alias("label"))
    )
    words = _Words(texts)
    starts, stops = words.character_spans(np.arange(len(words.ids)))
    tags = np.zeros(len(words.ids), bool)
    for doc_index, doc_spans in enumerate(spans.to_pylist()):
        doc_slice = slice(*words.bounds[doc_index : doc_index + 2])
        for span in doc_spans:
            tags[doc_slice] |= (starts[doc_slice] < span["stop"]) & (
                stops[doc_slice] > span["start"]
            )
    tagger = _fit_tagger(words, tags, tags, np.ones(len(texts), bool), sample)
    return ToxicityModel(
        tagger, _fit_logistic_link(tagger, texts, segment_sums(tags, words.bounds) > 0)
    )


def fit_on_documents(
    documents: DataFrame, labels: DataFrame, sample: Sample = Sample()
) -> ToxicityModel:
    """Fit a model on a bounded ``sample`` of ``labels`` (``doc_id``, and ``toxic`` as 0 or 1), skipping null labels.

    Toxic documents with no toxic keyword are excluded from tagger training. If there are no toxic documents, or no
    labels at all, every text gets a low score.
    """
    texts, label_values = sample.collect(
        documents, labels.selectExpr("doc_id", "int(toxic != 0) AS label")
    )
    words = _Words(texts)
    is_toxic = label_values.to_numpy() > 0
    is_keyword = _find_toxic_keywords(words, is_toxic)[words.ids]
    tags = is_keyword & np.repeat(is_toxic, np.diff(words.bounds))
    tagger = _fit_tagger(
        words,
        tags,
        is_keyword,
        ~is_toxic | (segment_sums(tags, words.bounds) > 0),
        sample,
    )
    return ToxicityModel(tagger, _fit_logistic_link(tagger, texts, is_toxic))


class _Words:
    """The words in a batch of texts, flattened like ``TokenBatch``, with hashed ``features`` per vocabulary entry."""

    def __init__(self, texts: pa.Array):
        self._bytes, self._offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts, "", " ")
        )
        boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE[self._bytes], prepend=False))
        self._starts = boundaries[::2]
        self._stops = boundaries[1::2]
        self.bounds = self._starts.searchsorted(self._offsets)
        self.follows = np.ones(len(self._starts) + 1, bool)
        self.follows[self.bounds] = False
        self.follows = self.follows[:-1]
        # The strings between consecutive boundaries alternate between words and separators.
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self._bytes)]
        strings = pa.Array.from_buffers(
            pa.large_string(), max(len(boundaries) - 1, 0), buffers
        )
        encoded = strings.filter(
            np.tile([True, False], len(self._starts))[:-1]
        ).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.features = _hash_features(
            pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _OTHER_PUNCTUATION)
        )

    def character_spans(
        self, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop character offsets of the given words within their texts."""
        continuation_offsets = np.flatnonzero(self._bytes & 0xC0 == 0x80)
        text_starts = self._offsets[self.bounds.searchsorted(word_indices, "right") - 1]
        byte_offsets = np.stack(
            [text_starts, self._starts[word_indices], self._stops[word_indices]]
        )
        text_starts, starts, stops = byte_offsets - continuation_offsets.searchsorted(
            byte_offsets
        )
        return starts - text_starts, stops - text_starts


def _hash_features(vocabulary: pa.Array) -> np.ndarray:
    """Return hashed indices into the weight vector: one row for the whole word and one per stem length."""
    content, offsets = get_bytes_and_offsets(vocabulary)
    features = [hash_strings(vocabulary)]
    stems = np.zeros(len(vocabulary), np.uint64)
    lengths = np.diff(offsets)
    for size in range(1, max(_STEM_BYTES) + 1):
        stems = (
            stems
            | np.append(content, np.uint8(0))[
                np.where(lengths >= size, offsets[:-1] + size - 1, -1)
            ]
        ) << 8
        if size in _STEM_BYTES:
            features.append(stems)
    return np.stack(
        [
            hash_to_buckets(values, _HASH_BITS, feature_type)
            for feature_type, values in enumerate(features)
        ]
    )


def _find_toxic_keywords(words: _Words, is_toxic: np.ndarray) -> np.ndarray:
    """Flag vocabulary entries with a feature that passes a likelihood-ratio test corrected for multiple comparisons."""
    is_original = _is_original(words)

    def count_features(doc_mask: np.ndarray) -> np.ndarray:
        doc_frequency = np.zeros(words.features.shape[1])
        for doc_index in np.flatnonzero(doc_mask):
            # Each vocabulary entry is incremented once per document, however often it occurs.
            doc_frequency[
                words.ids[words.bounds[doc_index] : words.bounds[doc_index + 1]]
            ] += 1
        return np.bincount(
            words.features.ravel(),
            np.tile(doc_frequency, len(words.features)),
            2**_HASH_BITS,
        )

    n_toxic = count_features(is_original & is_toxic)
    n_clean = count_features(is_original & ~is_toxic)
    base_rate = (n_toxic.sum() + 1) / (n_toxic.sum() + n_clean.sum() + 2)
    n_tested = np.count_nonzero(n_toxic + n_clean > 3)
    candidates = np.flatnonzero(
        n_toxic > max(_MIN_KEYWORD_PRECISION, base_rate) * (n_toxic + n_clean)
    )
    n_toxic = n_toxic[candidates]
    n_clean = n_clean[candidates]
    precision = n_toxic / (n_toxic + n_clean)
    llr = n_toxic * np.log(precision / base_rate) + n_clean * np.log(
        np.maximum(1 - precision, 1e-12) / (1 - base_rate)
    )
    return np.isin(words.features, candidates[llr > np.log1p(n_tested)]).any(axis=0)


def _is_original(words: _Words) -> np.ndarray:
    """Flag texts with mostly unseen word trigrams. Duplicates would make their rare words look like toxic keywords."""
    trigram_hashes = np.zeros(len(words.ids), np.uint32)
    for lag in range(3):
        trigram_hashes = (
            trigram_hashes + np.roll(words.ids, lag).view(np.uint32)
        ) * _HASH_MULTIPLIER
    _, first_occurrences = np.unique(trigram_hashes, return_index=True)
    return 2 * np.diff(
        np.sort(first_occurrences).searchsorted(words.bounds)
    ) >= np.diff(words.bounds)


def _fit_tagger(
    words: _Words,
    tags: np.ndarray,
    is_informative: np.ndarray,
    doc_mask: np.ndarray,
    sample: Sample,
    penalty: float = 0.05,
) -> Tagger:
    """Fit the tagger by maximising the tag likelihood over short passages of the texts selected by ``doc_mask``.

    Passages with an informative word are always included. The rest are downsampled according to ``sample`` and
    weighted by their inverse sampling probability.
    """
    lengths = np.diff(words.bounds)
    follows = words.follows & (np.arange(len(tags)) % _PASSAGE_WORDS > 0)
    passage_bounds = np.append(np.flatnonzero(~follows), len(tags))
    fraction = (
        1
        if sample.max_plain_passages is None
        else min(1, sample.max_plain_passages / len(passage_bounds))
    )
    keep_prob = np.where(segment_sums(is_informative, passage_bounds) > 0, 1, fraction)
    is_sampled = np.random.default_rng(sample.seed).random(len(keep_prob)) < keep_prob
    indices = np.flatnonzero(
        np.repeat(is_sampled, np.diff(passage_bounds)) & np.repeat(doc_mask, lengths)
    )
    follows, tags, weights = (
        follows[indices],
        tags[indices],
        1 / keep_prob[passage_bounds.searchsorted(indices, "right") - 1],
    )
    vocab_ids, ids = np.unique(words.ids[indices], return_inverse=True)
    buckets, features = np.unique(words.features[:, vocab_ids], return_inverse=True)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        (bias_offset, transition), feature_weights = parameters[:2], parameters[2:]
        emissions = (feature_weights[features].sum(axis=0) + _WORD_PRIOR + bias_offset)[
            ids
        ]
        loss, emission_grad, transition_grad = crf.negative_log_likelihood(
            emissions, transition, follows, tags, weights
        )
        feature_grad = np.bincount(
            features.ravel(), np.tile(np.bincount(ids, emission_grad), len(features))
        )
        gradient = np.append([emission_grad.sum(), transition_grad], feature_grad)
        return (
            loss + penalty * np.square(parameters).sum() / 2,
            gradient + penalty * parameters,
        )

    fitted = minimize(objective, np.zeros(2 + len(buckets)), max_steps=40)
    weight_table = np.zeros(2**_HASH_BITS, np.float32)
    weight_table[buckets] = fitted[2:]
    return Tagger(weight_table, _WORD_PRIOR + float(fitted[0]), float(fitted[1]))


def _document_features(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build per-document features: an intercept, a soft count of toxic words, its excess over one, and the length.

    Marginals are squared so that many small probabilities in a long text don't add up to a false positive. The excess
    feature lets the model learn from the labels whether a single word makes a text toxic.
    """
    soft_counts = segment_sums(np.square(marginals), bounds)
    lengths = np.diff(bounds)
    log_features = np.log1p(
        [10 * soft_counts, 10 * np.maximum(soft_counts - 1, 0), lengths / 200]
    )
    return np.column_stack([np.ones(len(lengths)), *log_features])


def _fit_logistic_link(
    tagger: Tagger, texts: pa.Array, is_toxic: np.ndarray, penalty: float = 0.3
) -> np.ndarray:
    batches = (
        _Words(texts[rows]) for rows in (slice(0), *iter_slices(texts, _SLICE_BYTES))
    )
    features = np.vstack(
        [_document_features(tagger.marginals(words), words.bounds) for words in batches]
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = _DOCUMENT_PRIOR + features @ weights
        loss = (
            np.logaddexp(0, np.where(is_toxic, -logits, logits)).sum()
            + penalty * np.square(weights).sum() / 2
        )
        return loss, (sigmoid(logits) - is_toxic) @ features + penalty * weights

    return minimize(objective, np.zeros(features.shape[1]))


def _extract_spans(words: _Words, marginals: np.ndarray) -> pa.Array:
    tagged = np.flatnonzero(marginals > 0.5)
    bounds = np.append(
        np.flatnonzero((np.diff(tagged, prepend=-2) > 1) | ~words.follows[tagged]),
        len(tagged),
    )
    starts, stops = words.character_spans(tagged)
    columns = [
        starts[bounds[:-1]],
        stops[bounds[1:] - 1],
        segment_sums(marginals[tagged], bounds) / np.diff(bounds),
    ]
    spans = pa.StructArray.from_arrays(columns, fields=list(_SPAN_TYPE))
    return pa.ListArray.from_arrays(
        tagged[bounds[:-1]].searchsorted(words.bounds), spans
    )
