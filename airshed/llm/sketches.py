"""Bottom-k document sketches: the ``k`` smallest hashes of a text's word shingles.

A sketch is a uniform sample of the distinct shingles, drawn consistently across texts, so sketches can be merged and
compared without the original texts (Broder, "On the Resemblance and Containment of Documents", 1997).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.batches import (
    lengths_to_offsets,
    apply_in_slices,
    hash_strings,
    mix64,
    to_tokens,
    sanitize_texts,
)
from airshed.llm.text import let

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Builds and queries sketches, which are ascending arrays of up to ``k`` hashes.

    Estimates are exact if the texts have fewer than ``k`` shingles combined; otherwise the error is about ``k ** -0.5``.
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "A sketch holds at least two hashes, and a shingle at least one word"
            )

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a full text, ignoring ASCII case and differences in whitespace.

        A text shorter than ``shingle_words`` is a single shingle. Null texts and texts with no words get an empty sketch.
        """
        return self.sketch_all(text)[0]

    def sketch_all(self, *texts: Column) -> Column:
        """Return an array with one sketch per text column. Duplicate texts within a batch are sketched only once."""
        n_texts = len(texts)

        @F.arrow_udf("array<array<bigint>>")
        def sketches(text_lists: pa.Array) -> pa.Array:
            encoded = sanitize_texts(text_lists.flatten()).dictionary_encode()
            results = apply_in_slices(
                self._sketches, encoded.dictionary, pa.list_(pa.int64())
            ).take(encoded.indices)
            return pa.ListArray.from_arrays(
                np.arange(len(text_lists) + 1) * n_texts, results
            )

        return sketches(F.array(*texts))

    def merge(self, sketch: Column, other: Column) -> Column:
        """Return the sketch of the union. Chunks overlapping by ``shingle_words - 1`` words give the full text's sketch."""
        return F.slice(F.sort_array(F.array_union(sketch, other)), 1, self.k)

    def merge_groups(
        self, df: DataFrame, keys: Sequence[str], column: str = "sketch"
    ) -> DataFrame:
        """Merge the sketches in ``column``, grouped by ``keys``. Null sketches count as empty, and null keys are kept.

        Each task emits only the ``k`` smallest hashes per group, so groups can be arbitrarily large.
        """
        hashes = df.select(
            F.struct(*keys).alias("key"), F.explode_outer(column).alias("hash")
        ).distinct()
        rank = F.row_number().over(
            Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k = hashes.withColumn("rank", rank).filter(F.col("rank") <= self.k)
        merged = bottom_k.groupBy("key").agg(
            F.sort_array(F.collect_list("hash")).alias("hashes")
        )
        return merged.select("key.*", F.col("hashes").alias(column))

    def resemblance(self, sketch: Column, other: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty."""
        combined = F.sort_array(F.concat(sketch, other))
        distinct = F.array_distinct(combined)
        # Among the k smallest hashes, shared ones appear twice in the combined array and the rest appear once.
        n_occurrences = F.coalesce(
            F.array_position(combined, F.get(distinct, self.k)) - 1, F.size(combined)
        )
        n_sampled = F.least(F.size(distinct), F.lit(self.k))
        return F.when(n_sampled > 0, (n_occurrences - n_sampled) / n_sampled).otherwise(
            1.0
        )

    def containment(self, sketch: Column, other: Column) -> Column:
        """Estimate the fraction of the first text's shingles that also occur in the other; 1 if the first is empty.

        Returns null if the other text is so much longer that all of the first sketch's hashes exceed its ``k``-th hash.
        """
        threshold = F.coalesce(F.get(other, self.k - 1), F.lit(_MAX_HASH))
        n_comparable = let(
            threshold,
            lambda max_hash: F.size(F.filter(sketch, lambda value: value <= max_hash)),
        )
        fraction = F.try_divide(F.size(F.array_intersect(sketch, other)), n_comparable)
        return F.when(F.size(sketch) == 0, 1.0).otherwise(fraction)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the ``k``-th smallest hash (the KMV estimator)."""
        estimate = F.try_divide(
            F.lit((self.k - 1) * float(_MAX_HASH)), F.get(sketch, self.k - 1)
        )
        return F.coalesce(estimate, F.size(sketch).cast("double"))

    def _sketches(self, texts: pa.Array) -> pa.Array:
        tokens = to_tokens(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
        word_hashes = hash_strings(tokens.vocabulary)[tokens.ids]
        multipliers = mix64(np.arange(1, self.shingle_words + 1, dtype=np.uint64)) | 1
        sketches = [
            self._least_hashes(word_hashes[start:stop], multipliers)
            for start, stop in pairwise(tokens.bounds)
        ]
        offsets = lengths_to_offsets([len(sketch) for sketch in sketches])
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(sketches).view(np.int64)
        )

    def _least_hashes(
        self, word_hashes: np.ndarray, multipliers: np.ndarray
    ) -> np.ndarray:
        if not len(word_hashes):
            return word_hashes
        hashes = np.sort(
            mix64(np.correlate(word_hashes, multipliers[: len(word_hashes)])) >> 1
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])][: self.k]


def to_hex(sketch: Column) -> Column:
    """Format a sketch as a comma-separated string of hexadecimal hashes."""
    return F.array_join(F.transform(sketch, F.hex), ",")
