"""Executor-side helpers for processing Arrow batches of text in size-bounded slices."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 4 * 2**20


class TokenBatch(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts: text ``i`` has ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``.

    Computations that depend only on the token string run once per vocabulary entry.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps a text array to a result array. Nulls are treated as empty."""

    @F.arrow_udf(from_arrow_type(return_type))
    def text_udf(texts: pa.Array) -> pa.Array:
        return apply_in_slices(func, sanitize_texts(texts), return_type, slice_bytes)

    return text_udf


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> pa.Array:
    results = [
        func(texts[row_slice]).cast(return_type)
        for row_slice in iter_slices(texts, slice_bytes)
    ]
    return pa.chunked_array(results, return_type).combine_chunks()


def sanitize_texts(texts: pa.Array) -> pa.Array:
    """Fill nulls with empty strings and replace invalid UTF-8 bytes, which Spark doesn't reject."""
    texts = texts.fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            texts.type,
        )
    return texts


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string array into contiguous row slices that exceed ``slice_bytes`` by less than one row."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    return map(slice, boundaries, boundaries[1:])


def to_tokens(token_lists: pa.ListArray) -> TokenBatch:
    """Dictionary-encode the token lists (one per text), dropping empty strings."""
    strings = token_lists.flatten()
    is_token = pc.binary_length(strings).to_numpy() > 0
    encoded = strings.filter(is_token).dictionary_encode()
    offsets = lengths_to_offsets(is_token)[
        lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    ]
    return TokenBatch(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and the offsets that delimit each string."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary_array = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[binary_array.offset :][
        : len(binary_array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment independently of the others. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string."""
    encoded = strings.dictionary_encode()
    uniques = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, uniques), np.uint64, len(uniques))[
        encoded.indices.to_numpy()
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_to_buckets(hashes: np.ndarray, bits: int, seed: int = 0) -> np.ndarray:
    """Map hashes to ``2**bits`` buckets. A different ``seed`` per feature type gives independent assignments."""
    return (mix64(hashes + np.uint64(seed)) >> 64 - bits).astype(np.int32)
