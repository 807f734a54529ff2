"""Empirical variogram: how differences between sites grow with distance.

The number of site pairs is quadratic in the network size, so sites are aggregated into hierarchical grid cells. The
count, mean and variance of two cells give the exact sum of squared differences over all their site pairs. If the
cells' minimum and maximum distances fall in the same bin, all those pairs are resolved at once. Other cell pairs are
split into child pairs, but only while they could still change a bin by more than the tolerance or populate an empty one.

Only pairs of coarse cells are materialized. Once there are enough to distribute across tasks, those cells become
tiles: finer cells are replicated to each pair that includes their tile, and tasks aggregate their pairs on the fly.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import PM25_FILTER
from airshed.functions import sphere
from airshed.functions.sphere import EARTH_RADIUS_KM
from airshed.operators.joins import join_skewed_lookup
from airshed.operators.sites import compute_yearly_site_means
from airshed.periods import Period
from airshed.plans.spatial.cell_pairs import (
    iter_child_pairs,
    chord_distance_bounds,
    build_cell_hierarchy,
)
from airshed.scratch import materialize
from airshed.session import get_shuffle_partitions
from airshed.sources.tables import Tables
from airshed.tasks import in_bounded_tasks

BIN_KM = 50
N_BINS = 10
# Switch to tiled aggregation once the cell pairs to split, and the site pairs in them, reach both thresholds.
MIN_TILE_PAIRS = 1000
MIN_SITE_PAIRS = 500_000
# After the smallest edge length, each cell is a single point.
_CELL_EDGES_KM = [
    1024.0,
    256.0,
    64.0,
    16.0,
    4.0,
    2.0,
    1.0,
    0.5,
    2.0**-3,
    2.0**-6,
    2.0**-9,
]
_BIN_RANGE_KEY = ("year", "first_bin", "last_bin")
_SUMMARY_COLUMNS = [
    "n",
    "mean",
    "variance",
    *(f"{end}_{axis}" for end in ("min", "max") for axis in sphere.AXES),
]
_RESULT_SCHEMA = pa.schema(
    {
        "year": pa.int32(),
        "distance_bin": pa.int32(),
        "n_pairs": pa.int64(),
        "semivariance": pa.float64(),
    }
)

# The site pair count and the sum of squared differences, keyed by year and bin.
BinTotals = dict[tuple[int, int], np.ndarray]


@in_bounded_tasks
def semivariances(levels: DataFrame, tolerance: float = 0.09) -> DataFrame:
    """Return the site pair count and half the mean squared difference in ``level``, per year and distance bin.

    Both have a relative error of at most ``tolerance``, and a bin appears if and only if it contains a pair.
    Pairs that remain unresolved contribute with half weight to each bin they could fall in.
    """
    sites = materialize(levels.withColumns(sphere.in_space()), "site-levels")
    cell = F.lit("whole globe")
    to_split = sites.select("year", cell.alias("a"), cell.alias("b")).distinct()
    finalized: list[Row] = []
    is_tiled, split_ranges = False, {}
    for edge in [*_CELL_EDGES_KM, None]:
        child = sphere.grid_cell(edge) if edge else F.struct(*sphere.AXES)
        if is_tiled:
            pairs = _aggregate_tile_pairs(
                to_split, _summarize_cells(sites, cell, child), split_ranges
            )
        else:
            pairs = materialize(
                _split_cell_pairs(to_split, _summarize_cells(sites, cell, child)),
                "cell-pairs",
            )
            cell = child
        # Safe to collect: the row count is bounded by the number of years and bins.
        bin_ranges = (
            pairs.groupBy(*_BIN_RANGE_KEY)
            .agg(F.sum("pairs").alias("pairs"), F.sum("squares").alias("squares"))
            .collect()
        )
        resolved, unresolved = _compute_bin_totals([*finalized, *bin_ranges])
        uncertain_bins = {
            key
            for key, totals in unresolved.items()
            if (totals > tolerance * resolved[key]).any()
        }
        to_refine = [
            row
            for row in bin_ranges
            if row.first_bin < row.last_bin
            and uncertain_bins.intersection(_expand_bin_range(row))
        ]
        finalized += [row for row in bin_ranges if row not in to_refine]
        if not to_refine:
            break
        if is_tiled:
            split_ranges[edge] = [row[: len(_BIN_RANGE_KEY)] for row in to_refine]
        else:
            to_split = pairs.filter(
                F.concat_ws(" ", *_BIN_RANGE_KEY).isin(
                    ["{} {} {}".format(*row) for row in to_refine]
                )
            )
            is_tiled = (
                sum(row.pairs for row in to_refine) >= MIN_SITE_PAIRS
                and to_split.count() >= MIN_TILE_PAIRS
            )
    rows = []
    for (year, distance_bin), resolved_totals in resolved.items():
        n_pairs, sum_squares = resolved_totals + unresolved[year, distance_bin] / 2
        rows.append(
            dict(
                zip(
                    _RESULT_SCHEMA.names,
                    (year, distance_bin, round(n_pairs), sum_squares / n_pairs / 2),
                    strict=True,
                )
            )
        )
    return levels.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _RESULT_SCHEMA)
    )


def _summarize_cells(sites: DataFrame, parent: Column, cell: Column) -> DataFrame:
    """Build a ``summary`` struct for each non-empty cell, by year and ``parent`` cell."""
    agg_exprs = (
        F.count("*").cast("double").alias("n"),
        F.avg("level").alias("mean"),
        F.var_pop("level").alias("variance"),
    )
    cells = sites.groupBy("year", parent.alias("parent"), cell.alias("cell")).agg(
        *agg_exprs, *sphere.bounding_box()
    )
    return cells.select("year", "parent", F.struct(*cells.columns[2:]).alias("summary"))


def _split_cell_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Split the cell pairs (``a``, ``b``) into child pairs. Resolved pairs are aggregated under null cell keys."""
    child_pairs = pairs.select("year", "a", "b").repartition(
        get_shuffle_partitions(pairs.sparkSession), "year", "a", "b"
    )
    for parent, child in (("a", "one"), ("b", "other")):
        child_pairs = join_skewed_lookup(
            child_pairs, children.toDF("year", parent, child), ["year", parent]
        )
    min_chord = sphere.length(
        "greatest(one.min_{0} - other.max_{0}, other.min_{0} - one.max_{0}, 0D)"
    )
    max_chord = sphere.length(
        "greatest(one.max_{0} - other.min_{0}, other.max_{0} - one.min_{0})"
    )
    n_pairs = "IF(one.cell = other.cell, one.n * (one.n - 1) / 2, one.n * other.n)"
    mean_square = "one.variance + other.variance + (one.mean - other.mean) * (one.mean - other.mean)"
    return (
        child_pairs.filter(f"(a != b OR one.cell <= other.cell) AND {n_pairs} > 0")
        .withColumns(
            {
                "first_bin": _distance_to_bin(min_chord),
                "last_bin": _distance_to_bin(max_chord),
            }
        )
        .filter(F.col("first_bin") < N_BINS)
        .withColumn(
            "cells",
            F.expr("IF(first_bin < last_bin, (one.cell AS a, other.cell AS b), NULL)"),
        )
        .groupBy(*_BIN_RANGE_KEY, "cells.a", "cells.b")
        .agg(
            F.expr(f"sum({n_pairs}) AS pairs"),
            F.expr(
                f"sum(IF(one.cell = other.cell, 0.5D, 1D) * one.n * other.n * ({mean_square})) AS squares"
            ),
        )
    )


def _aggregate_tile_pairs(
    tile_pairs: DataFrame, cells: DataFrame, split_ranges: dict[float, Sequence[tuple]]
) -> DataFrame:
    """Aggregate the pairs of ``cells`` in each tile pair (``a``, ``b``) by bin range.

    ``split_ranges`` maps each edge length between the tile size and the cell size to the bin ranges left to refine.
    """
    keys = ["year", "a", "b"]
    edges = list(split_ranges)
    bin_ranges = [np.array(ranges) for ranges in split_ranges.values()]
    shape = N_BINS + 1, N_BINS + 1

    def aggregate_tile_pair(group_key: tuple, *tiles: pa.Table) -> pa.Table:
        year = group_key[0].as_py()
        is_same_tile = group_key[1] == group_key[2]
        split_masks = np.zeros((len(edges), *shape), bool)
        for mask, ranges in zip(split_masks, bin_ranges, strict=True):
            mask[*ranges[ranges[:, 0] == year, 1:].T] = True
        summaries, hierarchies = [], []
        for tile in tiles[: 1 if is_same_tile else 2]:
            summary, low, high = np.split(
                np.stack([tile[name].to_numpy() for name in _SUMMARY_COLUMNS]), 3
            )
            order, hierarchy = build_cell_hierarchy(low, high, edges)
            summaries.append(summary[:, order])
            hierarchies.append(hierarchy)
        sums = np.zeros((2, *shape))

        def traverse(depth: int, *parents: np.ndarray) -> None:
            for a, b in iter_child_pairs(
                hierarchies[0][depth], hierarchies[-1][depth], *parents
            ):
                a, b = (a[a <= b], b[a <= b]) if is_same_tile else (a, b)
                chords = chord_distance_bounds(
                    hierarchies[0][depth + 1], hierarchies[-1][depth + 1], a, b
                )
                arcs = (
                    2
                    * EARTH_RADIUS_KM
                    * np.arcsin(np.minimum(chords / (2 * EARTH_RADIUS_KM), 1))
                )
                bins = np.minimum(arcs / BIN_KM, N_BINS).astype(int)
                range_index = bins[0] * shape[1] + bins[1]
                if depth < len(edges):
                    needs_split = split_masks[depth].take(range_index)
                    traverse(depth + 1, a[needs_split], b[needs_split])
                    continue
                pair_stats = _compute_pair_stats(
                    summaries[0].take(a, 1),
                    summaries[-1].take(b, 1),
                    is_same_tile & (a == b),
                )
                for total, stat in zip(sums, pair_stats, strict=True):
                    total += np.bincount(range_index, stat, total.size).reshape(shape)

        traverse(0, np.array([0]), np.array([0]))
        first_bin, last_bin = np.nonzero(sums[0, :N_BINS])
        columns = [
            np.full(len(first_bin), year),
            first_bin,
            last_bin,
            *sums[:, first_bin, last_bin],
        ]
        return pa.table(columns, names=[*_BIN_RANGE_KEY, "pairs", "squares"])

    cells = materialize(
        cells.select(
            "year", "parent", *(f"summary.{name}" for name in _SUMMARY_COLUMNS)
        ),
        "cells",
    )
    tile_pairs = tile_pairs.select(keys)
    replicated = (
        join_skewed_lookup(
            cells.withColumnRenamed("parent", side), tile_pairs, ["year", side]
        )
        for side in "ab"
    )
    # Pairing is CPU-heavy for its input size, so set the partition count to keep AQE from coalescing partitions.
    n_partitions = get_shuffle_partitions(cells.sparkSession)
    columns = [*keys, *_SUMMARY_COLUMNS]
    left, right = (
        df.select(columns).toDF(*columns).repartition(n_partitions, *keys).groupBy(keys)
        for df in replicated
    )
    return left.cogroup(right).applyInArrow(
        lambda group_key, a, b: aggregate_tile_pair(group_key, a, b),
        "year bigint, first_bin bigint, last_bin bigint, pairs double, squares double",
    )


def _compute_pair_stats(
    left: np.ndarray, right: np.ndarray, is_same_cell: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the site pair count and sum of squared differences from the count, mean and variance of two cells."""
    (n_a, mean_a, variance_a), (n_b, mean_b, variance_b) = left, right
    n_pairs = np.where(is_same_cell, n_a * (n_a - 1) / 2, n_a * n_b)
    sum_squares = (
        np.where(is_same_cell, 0.5, 1)
        * n_a
        * n_b
        * (variance_a + variance_b + (mean_a - mean_b) ** 2)
    )
    return n_pairs, np.where(n_pairs > 0, sum_squares, 0)


def _distance_to_bin(chord_km: Column) -> Column:
    """Map a chord length to its great-circle distance bin. Distances beyond the last bin share an overflow bin."""
    return F.least(F.floor(sphere.chord_to_arc(chord_km) / BIN_KM), F.lit(N_BINS))


def _expand_bin_range(bin_range: Row) -> list[tuple[int, int]]:
    return [
        (bin_range.year, distance_bin)
        for distance_bin in range(
            bin_range.first_bin, min(bin_range.last_bin + 1, N_BINS)
        )
    ]


def _compute_bin_totals(bin_ranges: Iterable[Row]) -> tuple[BinTotals, BinTotals]:
    """Return the totals known to fall in each bin (resolved) and those that might (unresolved)."""
    resolved = defaultdict(lambda: np.zeros(2))
    unresolved = defaultdict(lambda: np.zeros(2))
    for row in bin_ranges:
        for key in _expand_bin_range(row):
            (resolved if row.first_bin == row.last_bin else unresolved)[key] += (
                row.pairs,
                row.squares,
            )
    return resolved, unresolved


def spatial_variogram(
    spark: SparkSession, data_dir: str, tolerance: float = 0.09
) -> DataFrame:
    """Estimate the variogram of yearly PM2.5 site means for distances up to 500 km."""
    pm25 = Tables(spark, data_dir).concentrations(Period.DAILY, PM25_FILTER)
    return semivariances(compute_yearly_site_means(pm25), tolerance)
