"""Count how often each bit follows each context, with separate counts for any number of contexts.

An event is one byte of a text chunk (the ``piece`` column) together with the preceding bytes. It has one context for
each length in ``ORDERS``, identified by a 64-bit hash. Counts for the most frequent contexts are broadcast. For the
rest, events are hash-partitioned into buckets by their shortest infrequent context. Events that share a longer context
also share that key, so each bucket can be counted independently. Frequent contexts are never partition keys, which
avoids skew. The number of buckets scales with the input.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import lengths_to_offsets, get_bytes_and_offsets, mix64
from airshed.llm.packets import PACKET_SCHEMA, pack, unpack

LEAD = 4
ORDERS = (2, 3, 5, 12)

# The tag holds the weight of a training event, or the chunk ID of a query event.
_EVENT = np.dtype(
    [("history", np.uint8, max(ORDERS)), ("value", np.uint8), ("tag", np.int64)]
)
_EVENTS_PER_BATCH = 2**16
_EVENTS_PER_BUCKET = 2**17
_BUCKETS_PER_TASK = 128
_SAMPLED_EVENTS = 2**18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Context hashes, sorted cells and their counts, where cell = context index * 256 + byte value. This is a plain tuple
# so that executors can deserialize it without the package installed.
FrequentCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


class ByteCounts(NamedTuple):
    """Bit counts for a batch of events, stored once per distinct event.

    ``tags`` holds each event's tag, ``same_as`` maps each event to its distinct event, and ``places`` holds the
    distinct events' indices into ``pairs``.
    """

    tags: np.ndarray
    same_as: np.ndarray
    places: np.ndarray
    pairs: np.ndarray

    def steps(self, size: int) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of distinct events with the counts of the observed and opposite bit, by order and bit."""
        for start in range(0, self.places.shape[1], size):
            rows = slice(start, start + size)
            yield rows, np.ascontiguousarray(
                self.pairs.take(self.places[:, rows], axis=0).transpose(2, 0, 3, 1)
            )


@dataclass(frozen=True)
class ContextCounts:
    """Broadcast counts of ``frequent`` contexts, and packed training events (``seen``) in ``n_buckets`` buckets."""

    frequent: Broadcast
    seen: DataFrame
    n_buckets: int

    def gathered(self) -> DataFrame:
        """Return the training events, partitioned and sorted for ``iter_training_counts``."""
        return _repartition_packets(
            self.seen.withColumn("share", F.col("bucket")), self.n_buckets
        )

    def beside(self, chunks_df: DataFrame) -> DataFrame:
        """Co-partition events of ``chunks_df`` (``piece``, ``tag``) with training events for ``iter_query_counts``.

        Each even bucket holds training events, and the next odd bucket holds the matching query events. If query
        events far outnumber training events, they are salted and the training events are replicated for each salt.
        """
        n_salts = max(
            _count_events(chunks_df) // (self.n_buckets * _EVENTS_PER_BUCKET), 1
        )
        train_df = self.seen.selectExpr(
            "*", "0 AS side", f"explode(sequence(0, {n_salts - 1})) AS way"
        )
        query_df = _bucket_events(chunks_df, self.frequent, self.n_buckets)
        combined_df = train_df.union(
            query_df.selectExpr(
                "*", "1 AS side", f"pmod(hash(records), {n_salts}) AS way"
            )
        )
        salted_df = combined_df.withColumn(
            "share", F.col("bucket") * n_salts + F.col("way")
        )
        return _repartition_packets(
            salted_df.withColumn("bucket", F.expr("2 * share + side")),
            self.n_buckets * n_salts,
        )


def count_contexts(chunks_df: DataFrame, table_bits: int) -> ContextCounts:
    """Count contexts in all chunks, weighted by ``weight``. Broadcasts at most ``2 ** table_bits`` pairs per order."""
    chunks_df = chunks_df.selectExpr("piece", "weight AS tag")
    n_events = _count_events(chunks_df)
    contexts = _find_frequent_contexts(
        chunks_df, n_events // _SAMPLED_EVENTS + 1, (len(ORDERS) << table_bits) // 256
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(256 * len(contexts), np.int64)
        for events in _iter_events(batches):
            for indices in _places(_hash_contexts(events), contexts):
                matched = np.flatnonzero(indices >= 0)
                np.add.at(
                    counts,
                    indices[matched] << 8 | events["value"][matched],
                    events["tag"][matched],
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    totals = (
        chunks_df.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
        .sort_by("cell")
    )
    frequent_counts = (contexts, *(column.to_numpy() for column in totals.columns))
    frequent_bc = chunks_df.sparkSession.sparkContext.broadcast(frequent_counts)
    n_buckets = n_events // _EVENTS_PER_BUCKET + 1
    return ContextCounts(
        frequent_bc, _bucket_events(chunks_df, frequent_bc, n_buckets), n_buckets
    )


def iter_training_counts(
    batches: Iterable[pa.RecordBatch], frequent: FrequentCounts
) -> Iterator[ByteCounts]:
    """Yield the counts for one partition of ``ContextCounts.gathered``."""
    for _, parts in unpack(batches, _EVENT):
        events = np.concatenate(list(parts))
        yield _lookup_counts(events, events, frequent)


def iter_query_counts(
    batches: Iterable[pa.RecordBatch], frequent: FrequentCounts
) -> Iterator[ByteCounts]:
    """Yield the counts for the query events in one partition of ``ContextCounts.beside``."""
    train_by_bucket = {}
    for bucket, parts in unpack(batches, _EVENT):
        if bucket % 2:
            yield from (
                _lookup_counts(
                    part, train_by_bucket.get(bucket - 1, part[:0]), frequent
                )
                for part in parts
            )
        else:
            train_by_bucket = {bucket: np.concatenate(list(parts))}


def _count_events(chunks_df: DataFrame) -> int:
    return chunks_df.selectExpr(
        f"coalesce(sum(greatest(length(piece) - {LEAD}, 0)), 0)"
    ).first()[0]


def _find_frequent_contexts(
    chunks_df: DataFrame, stride: int, limit: int
) -> np.ndarray:
    """Return the most frequent contexts in a sample. Sampling affects where counts are stored, not their values."""
    sample = _pack_events(
        chunks_df, lambda events: np.zeros(len(events), np.int64), stride
    ).toArrow()
    events = np.frombuffer(b"".join(sample["records"].to_pylist()), _EVENT)
    contexts, counts = np.unique(_hash_contexts(events), return_counts=True)
    return contexts[np.argsort(-counts, kind="stable")[:limit]]


def _bucket_events(
    chunks_df: DataFrame, frequent_bc: Broadcast, n_buckets: int
) -> DataFrame:
    def assign_buckets(events: np.ndarray) -> np.ndarray:
        contexts = _hash_contexts(events)
        # An event whose contexts are all frequent can be assigned to any bucket.
        keys = np.arange(len(events), dtype=np.uint64)
        rows = np.arange(len(events))
        for order_hashes in contexts:
            is_rare = _places(order_hashes[rows], frequent_bc.value[0]) < 0
            keys[rows[is_rare]] = order_hashes[rows[is_rare]]
            rows = rows[~is_rare]
        return mix64(keys) % n_buckets

    return _pack_events(chunks_df, assign_buckets)


def _pack_events(
    chunks_df: DataFrame,
    bucket_func: Callable[[np.ndarray], np.ndarray],
    stride: int = 1,
) -> DataFrame:
    return chunks_df.mapInArrow(
        lambda batches: (
            pack(events, bucket_func(events))
            for events in _iter_events(batches, stride)
        ),
        PACKET_SCHEMA,
    )


def _repartition_packets(packets_df: DataFrame, n_shards: int) -> DataFrame:
    """Assign shards (the ``share`` column) to partitions round-robin, and sort each partition by bucket."""
    n_partitions = max(
        min(packets_df.sparkSession.sparkContext.defaultParallelism, n_shards),
        n_shards // _BUCKETS_PER_TASK,
    )
    partitioned_df = packets_df.repartitionById(
        n_partitions, (F.col("share") % n_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions("bucket").select("bucket", "records")


def _iter_events(
    batches: Iterable[pa.RecordBatch], stride: int = 1
) -> Iterator[np.ndarray]:
    for batch in batches:
        (content, byte_offsets), tags = (
            get_bytes_and_offsets(batch["piece"]),
            batch["tag"].to_numpy(),
        )
        event_offsets = lengths_to_offsets(np.maximum(np.diff(byte_offsets) - LEAD, 0))
        for start in range(0, event_offsets[-1], _EVENTS_PER_BATCH * stride):
            event_indices = np.arange(
                start,
                min(start + _EVENTS_PER_BATCH * stride, event_offsets[-1]),
                stride,
            )
            rows = event_offsets.searchsorted(event_indices, "right") - 1
            chunk_starts = byte_offsets[rows]
            positions = chunk_starts + LEAD + event_indices - event_offsets[rows]
            events = np.empty(len(rows), _EVENT)
            events["value"], events["tag"] = content.take(positions), tags[rows]
            # Pad contexts that extend past the start of the chunk by repeating its first byte.
            for lag in range(1, max(ORDERS) + 1):
                events["history"][:, lag - 1] = content.take(
                    np.maximum(positions - lag, chunk_starts)
                )
            yield events


def _hash_contexts(events: np.ndarray) -> np.ndarray:
    """Return the context hashes, indexed by order and event."""
    hashes = np.full(len(events), _HASH_MULTIPLIER)
    contexts = []
    for lag, lagged_bytes in enumerate(events["history"].T, start=1):
        hashes = (hashes + lagged_bytes) * _HASH_MULTIPLIER
        if lag in ORDERS:
            contexts.append(hashes := mix64(hashes))
    return np.stack(contexts)


def _places(contexts: np.ndarray, known_contexts: np.ndarray) -> np.ndarray:
    """Return the index of each context in ``known_contexts``, or -1 if it is missing."""
    indices = pc.index_in(contexts.ravel(), pa.array(known_contexts)).fill_null(-1)
    return indices.to_numpy().astype(np.int64).reshape(contexts.shape)


def _lookup_counts(
    query: np.ndarray, train: np.ndarray, frequent: FrequentCounts
) -> ByteCounts:
    """Look up the counts for the ``query`` events, given all ``train`` events in their bucket."""
    contexts, (frequent_contexts, frequent_cells, frequent_counts) = (
        _hash_contexts(query),
        frequent,
    )
    # Hash order is pseudorandom, which suits online learning, but deterministic across runs.
    unique_hashes, event_inverse = np.unique(
        mix64(contexts[-1] + query["value"]), return_inverse=True
    )
    unique_rows = np.empty(len(unique_hashes), np.intp)
    unique_rows[event_inverse] = np.arange(len(query))
    hash_arrays = [
        frequent_contexts,
        (contexts if train is query else _hash_contexts(train)).ravel(),
        contexts[:, unique_rows].ravel(),
    ]
    # Dictionary encoding assigns IDs in order of first appearance, so frequent contexts keep their indices.
    context_ids = (
        pa.array(np.concatenate(hash_arrays))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    _, train_offsets, query_offsets = np.split(
        context_ids << 8, np.cumsum([len(hash_arrays[0]), len(hash_arrays[1])])
    )

    is_rare = train_offsets >= 256 * len(frequent_contexts)
    rare_cells, rare_inverse = np.unique(
        (train_offsets | np.tile(train["value"], len(ORDERS)))[is_rare],
        return_inverse=True,
    )
    rare_counts = np.bincount(
        rare_inverse, np.tile(train["tag"], len(ORDERS))[is_rare]
    ).astype(np.int64)
    query_cells, pair_indices = np.unique(
        query_offsets | np.tile(query["value"][unique_rows], len(ORDERS)),
        return_inverse=True,
    )
    pairs = _bit_counts(
        query_cells,
        np.append(frequent_cells, rare_cells),
        np.append(frequent_counts, rare_counts),
    )
    return ByteCounts(
        query["tag"], event_inverse, pair_indices.reshape(len(ORDERS), -1), pairs
    )


def _bit_counts(
    query_cells: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the counts of the observed and opposite bit at each bit position of the query cells.

    Bytes that share a bit prefix form a contiguous range of cells, so counts are differences of prefix sums.
    """
    prefix_sums = lengths_to_offsets(counts)
    pairs = np.empty((2, 8, len(query_cells)), np.float32)
    low, high = (
        prefix_sums[cells.searchsorted((query_cells >> 8) + step << 8)]
        for step in (0, 1)
    )
    for bit in range(8):
        prefix = query_cells >> 7 - bit
        middle = prefix_sums[cells.searchsorted((prefix | 1) << 7 - bit)]
        is_one = prefix & 1 > 0
        total = high - low
        low = np.where(is_one, middle, low)
        high = np.where(is_one, high, middle)
        pairs[0, bit], pairs[1, bit] = high - low, total - (high - low)
    return np.ascontiguousarray(pairs.transpose(2, 0, 1))
