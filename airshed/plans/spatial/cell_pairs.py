"""Expand a pair of tiles into pairs of smaller cells within a task, in batches of bounded size."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_PAIRS_PER_BATCH = 2**14


class CellLevel(NamedTuple):
    """One level of a tile's cell hierarchy: bounding box corners per axis and the offset of each cell's first child."""

    low: np.ndarray
    high: np.ndarray
    first_child: np.ndarray


def build_cell_hierarchy(
    low: np.ndarray, high: np.ndarray, edges_km: Sequence[float]
) -> tuple[np.ndarray, list[CellLevel]]:
    """Return the sort order that makes a tile's sibling cells contiguous, and the levels of the hierarchy.

    Levels run from the whole tile, through each cell size in ``edges_km``, down to the input cells.
    """
    keys = [
        np.zeros((1, low.shape[1])),
        *(np.floor(low / edge) for edge in edges_km),
        np.arange(low.shape[1])[None],
    ]
    order = np.lexsort(np.vstack(keys)[::-1])
    low, high = low[:, order], high[:, order]
    offsets = [
        np.flatnonzero(
            np.diff(key[:, order], prepend=np.inf, append=np.inf).any(axis=0)
        )
        for key in keys
    ]
    return order, [
        CellLevel(
            np.minimum.reduceat(low, parent[:-1], 1),
            np.maximum.reduceat(high, parent[:-1], 1),
            child.searchsorted(parent),
        )
        for parent, child in zip(offsets, [*offsets[1:], offsets[-1]], strict=True)
    ]


def iter_child_pairs(
    level_a: CellLevel, level_b: CellLevel, a: np.ndarray, b: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the Cartesian product of child indices for each pair of cells ``a`` and ``b``, in batches."""
    first_a = level_a.first_child[a]
    first_b = level_b.first_child[b]
    n_children_b = level_b.first_child[b + 1] - first_b
    offsets = np.append(
        0, np.cumsum((level_a.first_child[a + 1] - first_a) * n_children_b)
    )
    for batch_start in range(0, offsets[-1], _PAIRS_PER_BATCH):
        pair_indices = np.arange(
            batch_start, min(batch_start + _PAIRS_PER_BATCH, offsets[-1])
        )
        parent = offsets.searchsorted(pair_indices, "right") - 1
        row, column = np.divmod(pair_indices - offsets[parent], n_children_b[parent])
        yield first_a[parent] + row, first_b[parent] + column


def chord_distance_bounds(
    level_a: CellLevel, level_b: CellLevel, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the minimum and maximum distance between the bounding boxes of cells ``a`` and ``b``."""
    squared_bounds = np.zeros((2, len(a)))
    for low_a, high_a, low_b, high_b in zip(
        level_a.low, level_a.high, level_b.low, level_b.high, strict=True
    ):
        gap_ab = low_a[a] - high_b[b]
        gap_ba = low_b[b] - high_a[a]
        squared_bounds[0] += np.maximum(np.maximum(gap_ab, gap_ba), 0) ** 2
        squared_bounds[1] += np.minimum(gap_ab, gap_ba) ** 2
    return np.sqrt(squared_bounds)
