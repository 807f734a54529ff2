"""Proximity joins on grid cells rather than points, since the cell count is bounded by the geographic extent."""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions import sphere
from airshed.operators.joins import join_skewed_lookup
from airshed.scratch import materialize
from airshed.session import get_shuffle_partitions

# One micrometre; prevents endless subdivision of a pair exactly at the distance threshold.
_TOLERANCE_KM = 1e-9
_SPLIT_FACTOR = 4
_LINK_COLUMNS = ["source", "target"]


def nearby_cell_pairs(cells: DataFrame, max_chord_km: float) -> DataFrame:
    """Return cell pairs, as structs ``a`` and ``b``, whose points are at most ``max_chord_km`` apart (``chord_km``).

    Each input row has a unique ``cell`` and a 3D point. Each pair is returned once, including self-pairs. The join
    key is a block twice as wide as ``max_chord_km``, so each cell only needs to probe eight blocks.
    """
    block_km = 2 * max_chord_km
    cell_struct = F.struct(*cells.columns)
    block_axes = {f"block_{axis}": axis for axis in sphere.AXES}
    block_keys = (
        F.floor(F.col(axis) / block_km).alias(block_col)
        for block_col, axis in block_axes.items()
    )
    probes = cells.select(cell_struct.alias("a")).repartition(
        get_shuffle_partitions(cells.sparkSession), "a"
    )
    for block_col, axis in block_axes.items():
        lower_block = F.floor(F.col(f"a.{axis}") / block_km - 0.5)
        probes = probes.withColumn(
            block_col, F.explode(F.array(lower_block, lower_block + 1))
        )
    return (
        join_skewed_lookup(
            probes, cells.select(cell_struct.alias("b"), *block_keys), list(block_axes)
        )
        .withColumn("chord_km", sphere.length("a.{0} - b.{0}"))
        .filter("a.x < b.x OR a.x = b.x AND a.cell <= b.cell")
        .filter(F.col("chord_km") <= max_chord_km)
        .drop(*block_axes)
    )


def proximity_links(points: DataFrame, radius_km: float) -> DataFrame:
    """Build edges (``source``, ``target``) with the same connectivity as linking all points within ``radius_km``.

    A ``point_id`` may have several positions. Cells are small enough that all their points are within the radius
    of each other, so each point links only to its cell's lowest ID, which represents the cell.
    """
    max_chord_km = sphere.arc_to_chord(radius_km)
    cell_km = max_chord_km / math.sqrt(3)
    points_3d = materialize(
        points.withColumns(sphere.in_space()).select("point_id", *sphere.AXES), "points"
    )
    cells = materialize(_aggregate_cells(points_3d, cell_km), "cells")
    gridded = points_3d.withColumn("cell", sphere.grid_cell(cell_km))
    intra_cell = (
        join_skewed_lookup(gridded, cells.select("cell", "anchor"), ["cell"])
        .select("point_id", "anchor")
        .toDF(*_LINK_COLUMNS)
    )
    inter_cell = _links_between_cells(points_3d, cells, cell_km, max_chord_km)
    return (
        reduce(DataFrame.union, inter_cell, intra_cell)
        .filter("source != target")
        .distinct()
    )


def _links_between_cells(
    points: DataFrame, cells: DataFrame, cell_km: float, max_chord_km: float
) -> Iterator[DataFrame]:
    """Yield edges between cells with a point pair within ``max_chord_km``, subdividing cell pairs until resolved."""
    gap_km = sphere.length("greatest(a.min_{0} - b.max_{0}, b.min_{0} - a.max_{0}, 0D)")
    is_linked = (sphere.length("a.{0} - b.{0}") <= max_chord_km + _TOLERANCE_KM).alias(
        "is_linked"
    )
    cell_ids = [F.col(f"{side}.cell").alias(side) for side in ("a", "b")]
    # Each cell's representative point is within max_chord_km of its other points, hence the factor of 3.
    pairs = nearby_cell_pairs(cells, 3 * max_chord_km).selectExpr(
        "a.anchor AS source", "b.anchor AS target", "a", "b"
    )
    while True:
        candidates = pairs.filter("source != target").filter(gap_km <= max_chord_km)
        evaluated = materialize(
            candidates.select(*_LINK_COLUMNS, is_linked, *cell_ids), "cell-pairs"
        )
        edges = evaluated.filter("is_linked").select(_LINK_COLUMNS).distinct()
        yield edges
        pairs = evaluated.filter("NOT is_linked").join(
            edges, _LINK_COLUMNS, "left_anti"
        )
        if pairs.isEmpty():
            return
        subcells = _aggregate_cells(
            points.withColumn("parent", sphere.grid_cell(cell_km)),
            cell_km / _SPLIT_FACTOR,
            "parent",
        )
        children = materialize(
            subcells.selectExpr("parent", "struct(*) AS child"), "cells"
        )
        for side in ("a", "b"):
            expanded = pairs.withColumnRenamed(side, "parent").join(children, "parent")
            pairs = expanded.drop("parent").withColumnRenamed("child", side)
        cell_km /= _SPLIT_FACTOR


def _aggregate_cells(points: DataFrame, cell_km: float, *extra_keys: str) -> DataFrame:
    """Return each non-empty cell with its lowest ID (``anchor``), bounding box and a representative point."""
    summary = points.groupBy(*extra_keys, sphere.grid_cell(cell_km).alias("cell")).agg(
        F.min("point_id").alias("anchor"),
        F.min(F.struct(*sphere.AXES)).alias("point"),
        *sphere.bounding_box(),
    )
    return summary.select("*", "point.*").drop("point")
