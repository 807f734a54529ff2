"""Shared numerical routines for model fitting. Data stays on the executors; only sums and parameters are sent."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_batches(
    df: DataFrame, stats_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``stats_fn`` to each Arrow batch of ``df`` and sum the resulting vectors of length ``size``."""
    return sum_over_tasks(
        df, lambda batches: sum(map(stats_fn, batches), np.zeros(size)), size
    )


def sum_over_tasks(
    df: DataFrame, stats_fn: Callable[[Iterable[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``stats_fn`` to each partition's Arrow batches and sum the resulting vectors of length ``size``."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"place": np.arange(size), "part": stats_fn(batches).astype(np.float64)}
        )

    partial_sums = df.mapInArrow(aggregate_partition, "place bigint, part double")
    totals = np.zeros(size)
    for i, total in partial_sums.groupBy("place").agg(F.sum("part")).collect():
        totals[i] = total
    return totals


def as_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists of doubles to a matrix with one row per list and NaN for null elements."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def get_parent_indices(list_array: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each element of the flattened array."""
    return np.repeat(np.arange(len(list_array)), list_array.value_lengths().to_numpy())


def solve_nonnegative(
    gram: np.ndarray, rhs: np.ndarray, sweeps: int = 50
) -> np.ndarray:
    """Minimise ``x' gram x / 2 - rhs' x`` over ``x >= 0`` for a batch of small problems, by coordinate descent."""
    solution = np.zeros_like(rhs)
    for _ in range(sweeps):
        for i in range(rhs.shape[-1]):
            negative_gradient = rhs[:, i] - np.einsum("nj,nj->n", gram[:, i], solution)
            step = negative_gradient / np.maximum(gram[:, i, i], np.finfo(float).tiny)
            solution[:, i] = np.maximum(solution[:, i] + step, 0)
    return solution
