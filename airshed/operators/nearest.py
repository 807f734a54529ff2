"""An exact k-nearest-neighbour join on the sphere, without a distance limit.

Points are partitioned into equal-count tiles: first into strips by longitude, then each strip by latitude. A query
searches its containing tile for an upper bound on the neighbour distance, then the other tiles within that bound.
Each query is therefore shuffled only a few times, regardless of the local point density.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.functions import sphere
from airshed.operators.joins import join_skewed_lookup
from airshed.operators.large_groups import number_rows
from airshed.operators.readings import POSITION
from airshed.scratch import materialize
from airshed.session import get_shuffle_partitions

POINTS_PER_TILE = 1024
QUERIES_PER_SEARCH = 2048

_QUERIES_PER_STACK = 64
# Pad distance bounds to include points that tie with a nearer point after rounding.
_TOLERANCE_KM = 2e-6
_ORIGIN_COLUMNS = [f"query_{axis}" for axis in sphere.AXES]
_TARGET_COLUMNS = list(sphere.AXES)
_IN_TILE = "longitude >= tile_west AND longitude < tile_east AND latitude >= tile_south AND latitude < tile_north"
_NEIGHBOR_SCHEMA = "chord_km double, bound_km double, is_first boolean"


class PointIndex:
    """A spatial index for ``k``-nearest-neighbour search over points with a ``point_id`` and valid coordinates.

    A query matches only points with the same values in the ``within`` columns.
    """

    def __init__(self, points: DataFrame, k: int, within: Sequence[str] = ()):
        # Use a constant join key when there are no grouping columns.
        self._whole = {} if within else {"whole_globe": F.lit(True)}
        self._k, self._within = k, [*within, *self._whole]
        # Among co-located points, only the k lowest IDs can be returned as neighbours.
        id_rank = F.row_number().over(
            Window.partitionBy(*within, *POSITION).orderBy("point_id")
        )
        candidates = (
            points.withColumn("place", id_rank)
            .filter(F.col("place") <= k)
            .drop("place")
        )
        tiled = _assign_tiles(
            candidates.withColumns(self._whole),
            self._within,
            max(POINTS_PER_TILE, 4 * k),
        )
        self._points = materialize(tiled.withColumns(sphere.in_space()), "points")
        self._tiles = materialize(_tiles(self._points, self._within), "tiles")

    def nearest(
        self, queries: DataFrame, key: Sequence[str], decimals: int = 9
    ) -> DataFrame:
        """Join each query position, unique by ``key``, to its k nearest points, or to all points if there are fewer.

        Distances are compared after rounding to ``decimals`` places (at least six); ties go to the lower ID. Returns
        the query columns, the remaining point columns, ``distance_km`` and a 1-based ``neighbor_rank``.
        Each ``area`` holds a bounded number of nearby queries, which therefore share many neighbours.
        """
        queries = queries.withColumns(self._whole)
        probes = (
            self._with_tiles(queries)
            .filter(_IN_TILE)
            .withColumn("bound_km", F.lit(math.inf))
        )
        local = self._search(probes, queries.columns, key).withColumn(
            "area", F.xxhash64(*self._within, "tile", "part")
        )
        local = materialize(local, "near-points")

        columns = [*queries.columns, "area"]
        bounded_queries = local.filter("is_first").select(
            *columns, "bound_km", F.col("tile").alias("home")
        )
        gap_km = sphere.length("greatest(min_{0} - query_{0}, query_{0} - max_{0}, 0D)")
        other_probes = self._with_tiles(bounded_queries).filter(
            (gap_km <= F.col("bound_km")) & F.expr("tile != home")
        )

        rounded_distance = F.floor(F.col("distance_km") * 10.0**decimals + 0.5)
        rank_window = Window.partitionBy(*self._within, *key, "area").orderBy(
            rounded_distance, "point_id"
        )
        return (
            local.unionByName(self._search(other_probes, columns, key))
            .withColumn("distance_km", sphere.chord_to_arc(F.col("chord_km")))
            .repartition(get_shuffle_partitions(queries.sparkSession), "area")
            .withColumn("neighbor_rank", F.row_number().over(rank_window))
            .filter(F.col("neighbor_rank") <= self._k)
            .drop("tile", "part", "chord_km", "bound_km", "is_first", *self._whole)
        )

    def _with_tiles(self, queries: DataFrame) -> DataFrame:
        query_coords = dict(
            zip(_ORIGIN_COLUMNS, sphere.in_space().values(), strict=True)
        )
        return join_skewed_lookup(
            queries.withColumns(query_coords), self._tiles, self._within
        )

    def _search(
        self, probes: DataFrame, columns: list[str], key: Sequence[str]
    ) -> DataFrame:
        """For each (query, tile) probe, return its ``columns`` with the tile's k nearest points within ``bound_km``.

        The result has the tightened bound, and ``is_first`` flags one row per probe. A tile with many probes is
        replicated once per salt bucket (``part``).
        """
        k, tile_keys = self._k, [*self._within, "tile"]
        probes = materialize(
            probes.select(*columns, *_ORIGIN_COLUMNS, "bound_km", "tile"), "visits"
        )
        salt_counts = probes.groupBy(tile_keys).agg(
            F.ceil(F.count("*") / QUERIES_PER_SEARCH).alias("parts")
        )
        salted = join_skewed_lookup(probes, salt_counts, tile_keys).withColumn(
            "part", F.pmod(F.xxhash64(*key), "parts")
        )
        replicated = join_skewed_lookup(
            self._points, salt_counts, tile_keys
        ).withColumn("part", F.expr("explode(sequence(0L, parts - 1))"))
        query_cols = [*columns, "tile", "part"]
        point_cols = self._points.drop(
            *tile_keys, "strip", *POSITION, *sphere.AXES
        ).columns
        neighbor_schema = StructType.fromDDL(_NEIGHBOR_SCHEMA)
        schema = StructType(
            [
                *salted.select(query_cols).schema,
                *replicated.select(point_cols).schema,
                *neighbor_schema,
            ]
        ).toNullable()

        def search_tile(queries: pa.Table, points: pa.Table) -> pa.Table:
            origins = np.stack([queries[axis].to_numpy() for axis in _ORIGIN_COLUMNS])
            targets = np.stack([points[axis].to_numpy() for axis in _TARGET_COLUMNS])
            query_idx, point_idx, *distances = _find_k_nearest(
                origins, targets, queries["bound_km"].to_numpy(), k
            )
            pairs = [
                *queries.select(query_cols).take(query_idx).columns,
                *points.select(point_cols).take(point_idx).columns,
            ]
            return pa.table(
                [*pairs, *distances, np.diff(query_idx, prepend=-1) > 0],
                names=schema.names,
            )

        # The search is CPU-heavy relative to its input size, so its partitions must not be coalesced.
        num_partitions = get_shuffle_partitions(probes.sparkSession)
        group_keys = [*tile_keys, "part"]
        grouped_queries, grouped_points = (
            df.toDF(*df.columns)
            .repartition(num_partitions, *group_keys)
            .groupBy(group_keys)
            for df in (
                salted.drop("parts"),
                replicated.select(*group_keys, *point_cols, *sphere.AXES),
            )
        )
        return grouped_queries.cogroup(grouped_points).applyInArrow(search_tile, schema)


def _find_k_nearest(
    origins: np.ndarray, targets: np.ndarray, bounds: np.ndarray, k: int
) -> list[np.ndarray]:
    """Find each origin's k nearest targets within its bound. Return both indices, chord lengths and updated bounds."""
    results = []
    for start in range(0, len(bounds), _QUERIES_PER_STACK):
        batch = slice(start, start + _QUERIES_PER_STACK)
        chords = np.sqrt(
            sum(
                (dst - src[batch, None]) ** 2
                for src, dst in zip(origins, targets, strict=True)
            )
        )
        batch_bounds = bounds[batch]
        if chords.shape[1] >= k:
            batch_bounds = np.minimum(
                batch_bounds,
                np.partition(chords, k - 1, axis=1)[:, k - 1] + _TOLERANCE_KM,
            )
        origin_idx, target_idx = np.nonzero(chords <= batch_bounds[:, None])
        results.append(
            (
                start + origin_idx,
                target_idx,
                chords[origin_idx, target_idx],
                batch_bounds[origin_idx],
            )
        )
    return [np.concatenate(column) for column in zip(*results, strict=True)]


def _assign_tiles(points: DataFrame, within: list[str], size: int) -> DataFrame:
    """Add ``strip`` and ``tile``. Tiles hold ``size / 2`` to ``size`` points; a group's only tile may hold fewer."""
    strips = number_rows(points, within, [*POSITION, "point_id"]).withColumn(
        "strip",
        F.expr(f"(row_no - 1) * ceil(sqrt(group_size / {size})) DIV group_size"),
    )
    by_strip = Window.partitionBy(*within, "strip")
    by_latitude = by_strip.orderBy("latitude", "row_no")
    return (
        strips.withColumns(
            {
                "n_before": F.row_number().over(by_latitude) - 1,
                "n_points": F.count("*").over(by_strip),
            }
        )
        .withColumn(
            "tile",
            F.expr(
                f"shiftleft(strip, 32) + n_before * ceil(n_points / {size}) DIV n_points"
            ),
        )
        .select(*points.columns, "strip", "tile")
    )


def _tiles(points: DataFrame, within: list[str]) -> DataFrame:
    """Compute each tile's 3D bounding box and lon/lat boundaries. Every position falls in exactly one tile."""
    tiles = points.groupBy(*within, "strip", "tile").agg(
        *(F.min(name).alias(name) for name in POSITION), *sphere.bounding_box()
    )
    strip_window = Window.partitionBy(within).orderBy("strip")
    tile_window = Window.partitionBy(*within, "strip").orderBy("tile")

    def get_strip_start(offset: int) -> Column:
        return F.min("longitude").over(strip_window.rangeBetween(offset, offset))

    boundaries = {
        "tile_west": F.when(F.col("strip") > 0, get_strip_start(0)).otherwise(
            -math.inf
        ),
        "tile_east": F.coalesce(get_strip_start(1), F.lit(math.inf)),
        "tile_south": F.when(
            F.row_number().over(tile_window) > 1, F.col("latitude")
        ).otherwise(-math.inf),
        "tile_north": F.lead("latitude", default=math.inf).over(tile_window),
    }
    return tiles.withColumns(boundaries).drop("strip", *POSITION)
