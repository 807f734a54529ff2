"""Near-duplicate detection with SimHash: texts that share most shingles get fingerprints that differ in few bits."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import make_text_udf
from airshed.llm.pigeonhole import BITS, hamming_links
from airshed.llm.rows import document_key, filter_by_lookup
from airshed.operators.graphs import connected_components
from airshed.operators.joins import join_skewed_lookup
from airshed.scratch import materialize

_SEED = 42
# Per-bit votes are summed as uint16, so cap the batch size to avoid overflow.
_VOTES_PER_BATCH = 2**15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. Repeated shingles count each time. A text with fewer
    than ``shingle_words`` words is a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_simhash(text.lower().split(), shingle_words) for text in encoded],
            pa.int64(),
        )

    return make_text_udf(fingerprint_batch, pa.int64())(text)


def near_duplicate_groups(
    documents: DataFrame, max_distance: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint``, and its group's ``component_id`` and ``group_size``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is a group,
    identified by its smallest non-null id. Texts with no words and duplicate rows are grouped like any others.
    """
    return _assign_duplicate_groups(documents, max_distance, shingle_words).select(
        "key.doc_id",
        F.format_string("%016x", "code").alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    documents: DataFrame, max_distance: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``near_duplicate_groups``, preserving all columns."""
    duplicates = _assign_duplicate_groups(
        documents, max_distance, shingle_words
    ).filter("group_size > 1")
    duplicate_keys = materialize(
        duplicates.selectExpr("key", "key = keeper AS stays").distinct(),
        "near-duplicates",
    )
    unique_docs = filter_by_lookup(
        documents, document_key(), duplicate_keys, "left_anti"
    )
    canonical_docs = filter_by_lookup(
        documents, document_key(), duplicate_keys.filter("stays"), "left_semi"
    )
    return unique_docs.union(canonical_docs.dropDuplicates(["doc_id", "text"]))


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(width)), strict=False),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def _assign_duplicate_groups(
    documents: DataFrame, max_distance: int, shingle_words: int
) -> DataFrame:
    """Return each row's ``key``, fingerprint (``code``), canonical row key (``keeper``) and ``group_size`` in rows."""
    code = fingerprint(F.col("text"), shingle_words).alias("code")
    fingerprints = materialize(
        documents.select(document_key().alias("key"), code), "fingerprints"
    )
    # Exact duplicates share a fingerprint, so deduplicate first to search each fingerprint only once.
    singletons = fingerprints.select(
        "code", F.col("key").alias("keeper"), F.lit(1).alias("group_size")
    )
    distinct_codes = materialize(
        _merge_groups(singletons, "code"), "distinct-fingerprints"
    )
    components = connected_components(
        hamming_links(distinct_codes.select("code"), max_distance)
    )
    assignments = join_skewed_lookup(
        distinct_codes, components.withColumnRenamed("node", "code"), ["code"], "left"
    )
    assignments = materialize(
        assignments.withColumn("component", F.coalesce("component", "code")),
        "linked-fingerprints",
    )
    groups = _merge_groups(assignments, "component").filter("group_size > 1")
    groups_by_code = join_skewed_lookup(
        assignments.select("code", "component"), groups, ["component"]
    )
    return join_skewed_lookup(
        fingerprints, groups_by_code, ["code"], "left"
    ).selectExpr(
        "key",
        "code",
        "coalesce(keeper, key) AS keeper",
        "coalesce(group_size, 1) AS group_size",
    )


def _merge_groups(groups: DataFrame, group_column: str) -> DataFrame:
    canonical_key = F.min_by("keeper", F.struct(F.isnull("keeper.doc_id"), "keeper"))
    return groups.groupBy(group_column).agg(
        canonical_key.alias("keeper"), F.sum("group_size").alias("group_size")
    )
