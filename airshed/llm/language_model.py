"""Score documents with a context-mixing language model and an add-one smoothed unigram baseline.

Each text is tokenized into ASCII-lowercased words plus an end token, each followed by one space. The model predicts a
token's first two bytes from the previous token's suffix, and the remaining bytes from the token's own prefix. A text
therefore splits into pieces with additive code lengths:

    "big cats"  ->  boundary pieces "  \\n bi", "big ca", "ats \\n "   and word pieces "  big ", "  cats ", "  \\n "

Spark counts pieces across the corpus, the model trains on those counts and scores each distinct piece once, and the
scores are joined back to the documents. Bit-level work thus scales with vocabulary size rather than corpus size.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.batches import (
    get_bytes_and_offsets,
    segment_sums,
    iter_slices,
    make_text_udf,
    to_tokens,
    sanitize_texts,
)
from airshed.llm.context_counts import LEAD
from airshed.llm.context_mixing import train_mixer
from airshed.scratch import materialize

# Words never contain whitespace, so the end token can't collide with a word.
_END_MARKER = b"\n"
_HEAD = 2
_MAX_BUFFERED_PIECES = 750_000
_PIECE_COUNTS_SCHEMA = (
    "piece binary, is_word boolean, occurrences bigint, weight bigint"
)
# Per-piece measures that are summed for each document.
_MEASURES = ("n_tokens", "n_known", "log_counts", "n_bytes", "bits")
_PARTIAL_SUMS = pa.struct(
    [*((name, pa.float64()) for name in _MEASURES), ("rare", pa.list_(pa.binary()))]
)


def score_documents(
    documents: DataFrame,
    is_training: Column,
    table_bits: int = 21,
    max_broadcast_pieces: int = 400_000,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score every row. The result has only these columns:

    - ``doc_id``, and ``held_out``: whether the row was excluded from training;
    - ``n_tokens`` and ``n_known``: the row's total and in-vocabulary token counts;
    - ``train_tokens``: the number of tokens in the training set;
    - ``base_score`` and ``score``: the log10 probability of the tokens under the baseline and under the model;
    - ``bits_per_byte``: the model's code length per byte, which is low for predictable text.

    Null or empty text consists of just the end token. Duplicate rows are each counted and scored. With no training rows
    the model uses 8 bits per byte. Every context has its own counts; ``table_bits`` only limits how many are broadcast.
    Up to ``max_broadcast_pieces`` frequent pieces are broadcast and the rest are joined, which doesn't affect results.
    """
    texts = documents.select(
        "doc_id", "text", F.coalesce(is_training, F.lit(False)).alias("is_training")
    )
    counts = materialize(_count_pieces(texts), "piece-counts")
    train_counts = counts.filter("weight > 0")
    model = train_mixer(train_counts, table_bits)
    train_tokens, vocab_size = (
        train_counts.filter("is_word")
        .selectExpr("coalesce(sum(weight), 0)", "count(*)")
        .first()
    )
    pieces = model.with_code_lengths(counts).selectExpr(
        "piece",
        "occurrences",
        "int(is_word) AS n_tokens",
        "int(is_word AND weight > 0) AS n_known",
        "IF(is_word, log10(weight + 1), 0) AS log_counts",
        f"length(piece) - {LEAD} AS n_bytes",
        "bits",
    )
    return _sum_piece_measures(
        texts, materialize(pieces, "coded-pieces"), max_broadcast_pieces
    ).select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        F.col("n_tokens").cast("bigint"),
        F.col("n_known").cast("bigint"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("log_counts")
            - F.col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


class _Pieces(NamedTuple):
    """Dictionary-encoded pieces, as in ``TokenBatch``. The first ``n_words`` vocabulary entries are word pieces."""

    vocabulary: pa.Array
    n_words: int
    ids: np.ndarray
    bounds: np.ndarray


def _split_into_pieces(texts: pa.Array) -> _Pieces:
    """Split texts into one boundary piece and one word piece per token.

    The two kinds can't collide: only a boundary piece has leading context that ends in a space followed by more bytes.
    """
    words = to_tokens(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    tokens = pa.concat_arrays(
        [words.vocabulary.cast(pa.binary()), pa.array([_END_MARKER])]
    )
    token_ids = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))
    word_pieces = pc.binary_join_element_wise(b" " * (LEAD - _HEAD), tokens, b" ", b"")
    data, offsets = get_bytes_and_offsets(word_pieces)
    # Pack each boundary piece into a uint64: the previous token's suffix followed by the next token's prefix.
    suffixes, prefixes = np.zeros((2, len(tokens), 8), np.uint8)
    suffixes[:, :LEAD] = data[offsets[1:, None] + np.arange(-LEAD, 0)]
    prefixes[:, LEAD : LEAD + _HEAD] = data[
        offsets[:-1, None] + np.arange(LEAD - _HEAD, LEAD)
    ]
    # np.roll wraps around, so the first token of every text is preceded by an end token.
    halves = np.roll(suffixes.view(np.uint64).take(token_ids), 1), prefixes.view(
        np.uint64
    ).take(token_ids)
    boundaries = pa.array(halves[0] | halves[1]).dictionary_encode()
    boundary_pieces = pc.binary_slice(
        boundaries.dictionary.view(pa.binary(8)).cast(pa.binary()), 0, LEAD + _HEAD
    )
    piece_ids = np.column_stack(
        [boundaries.indices.to_numpy() + len(tokens), token_ids]
    ).ravel()
    return _Pieces(
        pa.concat_arrays([word_pieces, boundary_pieces]),
        len(tokens),
        piece_ids,
        2 * (words.bounds + np.arange(len(texts) + 1)),
    )


def _count_pieces(texts: DataFrame) -> DataFrame:
    """Count each distinct ``piece`` across all rows (``occurrences``) and across training rows (``weight``)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        sanitized = (
            batch.set_column(0, "text", sanitize_texts(batch["text"]))
            for batch in batches
        )
        for rows in (
            batch[row_slice]
            for batch in sanitized
            for row_slice in iter_slices(batch["text"])
        ):
            buffer.append(_count_slice_pieces(rows))
            if sum(map(len, buffer)) > _MAX_BUFFERED_PIECES:
                yield from _merge_counts(buffer)
                buffer = []
        if buffer:
            yield from _merge_counts(buffer)

    totals = (F.sum(name).alias(name) for name in ("occurrences", "weight"))
    counts = (
        texts.select("text", "is_training")
        .mapInArrow(count_partition, _PIECE_COUNTS_SCHEMA)
        .groupBy("piece", "is_word")
        .agg(*totals)
    )
    # Sort by hash so the model reads pieces in a pseudorandom but deterministic order.
    return counts.sortWithinPartitions(F.xxhash64("piece"))


def _count_slice_pieces(rows: pa.RecordBatch) -> pa.Table:
    pieces = _split_into_pieces(rows["text"])
    is_training = np.repeat(
        rows["is_training"].to_numpy(zero_copy_only=False), np.diff(pieces.bounds)
    )
    return pa.table(
        {
            "piece": pieces.vocabulary,
            "is_word": np.arange(len(pieces.vocabulary)) < pieces.n_words,
            "occurrences": np.bincount(pieces.ids),
            "weight": np.bincount(
                pieces.ids[is_training], minlength=len(pieces.vocabulary)
            ),
        }
    )


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    groups = pa.concat_tables(counts).group_by(["piece", "is_word"], use_threads=False)
    totals = groups.aggregate([("occurrences", "sum"), ("weight", "sum")])
    return totals.rename_columns(counts[0].column_names).to_batches()


def _sum_piece_measures(
    texts: DataFrame, pieces: DataFrame, max_broadcast_pieces: int
) -> DataFrame:
    """Sum the measures of each row's pieces.

    Frequent pieces are resolved map-side from a broadcast table. Only the rarer ones are joined, which avoids hot keys.
    """
    frequent_table = (
        _most_frequent_pieces(pieces, max_broadcast_pieces)
        .select("piece", *_MEASURES)
        .toArrow()
        .combine_chunks()
    )
    frequent_broadcast = texts.sparkSession.sparkContext.broadcast(frequent_table)

    def sum_frequent_pieces(strings: pa.Array) -> pa.Array:
        batch = _split_into_pieces(strings)
        lookup = frequent_broadcast.value
        vocab_indices = (
            pc.index_in(lookup["piece"], batch.vocabulary).fill_null(-1).to_numpy()
        )
        matched_rows = np.flatnonzero(vocab_indices >= 0)
        values = np.zeros(len(batch.vocabulary))
        is_rare = np.ones(len(batch.vocabulary), bool)
        is_rare[vocab_indices[matched_rows]] = False
        sums = []
        for name in _MEASURES:
            values[vocab_indices[matched_rows]] = lookup[name].to_numpy()[matched_rows]
            sums.append(segment_sums(values.take(batch.ids), batch.bounds))
        rare_indices = np.flatnonzero(is_rare.take(batch.ids))
        rare_lists = pa.ListArray.from_arrays(
            rare_indices.searchsorted(batch.bounds),
            batch.vocabulary.take(batch.ids[rare_indices]),
        )
        return pa.StructArray.from_arrays(
            [*sums, rare_lists], fields=list(_PARTIAL_SUMS)
        )

    partial_sums = make_text_udf(sum_frequent_pieces, _PARTIAL_SUMS)(
        F.col("text")
    ).alias("partial")
    rows = texts.select("doc_id", "is_training", partial_sums).select(
        "doc_id", "is_training", "partial.*"
    )
    rows = materialize(
        rows.withColumn("row", F.monotonically_increasing_id()), "partial-scores"
    )
    rare_pieces = rows.select("row", F.explode("rare").alias("piece")).join(
        pieces, "piece"
    )
    rare_sums = rare_pieces.groupBy("row").agg(
        F.struct(*(F.sum(name).alias(name) for name in _MEASURES)).alias("rest")
    )
    totals = (f"{name} + coalesce(rest.{name}, 0) AS {name}" for name in _MEASURES)
    return rows.join(rare_sums, "row", "left").selectExpr(
        "doc_id", "is_training", *totals
    )


def _most_frequent_pieces(
    pieces: DataFrame, limit: int, max_bytes: int = 64
) -> DataFrame:
    """Return up to ``limit`` of the most frequent short pieces, dropping any tied group that would exceed the limit."""
    short_pieces = pieces.filter(F.col("n_bytes") <= max_bytes)
    # The unpartitioned window stays small: n occurrences produce at most sqrt(2n) distinct counts.
    histogram = short_pieces.groupBy("occurrences").count()
    ranked = histogram.withColumn(
        "rank", F.sum("count").over(Window.orderBy(F.desc("occurrences")))
    )
    (cutoff,) = (
        ranked.filter(F.col("rank") > limit).select(F.max("occurrences")).first()
    )
    return short_pieces.filter(F.col("occurrences") > (cutoff or 0))
