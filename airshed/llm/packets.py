"""Pack small fixed-size records into binary rows by bucket, to avoid Spark's per-record overhead in a shuffle."""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

PACKET_SCHEMA = "bucket bigint, records binary"

_RECORDS_PER_PACKET = 64
_PACKETS_PER_BATCH = 8192


def pack(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize ``records`` into ``PACKET_SCHEMA`` rows grouped by bucket. ``records`` must not be empty."""
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    buckets = buckets[order].astype(np.int64)
    data = np.asarray(records).view(f"V{records.itemsize}").take(order)
    starts = np.union1d(
        np.flatnonzero(np.diff(buckets)) + 1,
        np.arange(0, len(buckets), _RECORDS_PER_PACKET),
    )
    offsets = (np.append(starts, len(buckets)) * records.itemsize).astype(np.int32)
    packets = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return pa.record_batch({"bucket": buckets[starts], "records": packets})


def unpack(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Group consecutive packets by bucket, and yield each bucket with its records in bounded-size arrays."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["records"], strict=True)
    )
    for bucket, bucket_rows in groupby(rows, itemgetter(0)):
        payloads = (packet.as_py() for _, packet in bucket_rows)
        yield bucket, (
            np.frombuffer(b"".join(chunk), dtype)
            for chunk in batched(payloads, _PACKETS_PER_BATCH)
        )
