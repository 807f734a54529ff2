"""Compare spatial search results with brute-force solutions."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.operators.graphs import connected_components
from airshed.operators.nearest import PointIndex
from airshed.operators.proximity import proximity_links
from airshed.plans.quality.neighbors import join_nearest_neighbors
from airshed.plans.spatial.variogram import semivariances, spatial_variogram
from tests.comparison import assert_same_rows, haversine, run_sql, collect_tuples
from tests.rows import make_df

POINT_SCHEMA = "point_id int, longitude double, latitude double"


def add_point_ids(coords: np.ndarray) -> list[tuple]:
    return [(point_id, *coord) for point_id, coord in enumerate(coords.tolist())]


def compute_exact_variogram(
    coords: np.ndarray, levels: np.ndarray
) -> dict[int, tuple[int, float]]:
    left_idx, right_idx = np.triu_indices(len(levels), 1)
    bins = (haversine(coords, coords)[left_idx, right_idx] // 50).astype(int)
    counts = np.bincount(bins)
    squared_diff_sums = np.bincount(bins, (levels[left_idx] - levels[right_idx]) ** 2)
    return {
        int(b): (int(counts[b]), squared_diff_sums[b] / counts[b] / 2)
        for b in np.flatnonzero(counts[:10])
    }


def test_knn_handles_dense_clusters_sparse_regions_poles_and_antimeridian(spark):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [
            rng.normal((-80, 33), 0.01, (500, 2)),
            np.tile((-80.5, 33.0), (100, 1)),
            rng.uniform((-100, 25), (-70, 45), (400, 2)),
            [(179.9, 0), (-179.8, 0), (180, 0.1), (10, 89.9), (-170, 89.8), (0, -90)],
        ]
    )
    queries = np.vstack(
        [points[::7], points[-6:], rng.uniform((-180, -90), (180, 90), (100, 2))]
    )
    index = PointIndex(make_df(spark, add_point_ids(points), POINT_SCHEMA), k=5)
    neighbors_df = index.nearest(
        make_df(
            spark, add_point_ids(queries), POINT_SCHEMA.replace("point_id", "query_id")
        ),
        ["query_id"],
    )
    distances_km = haversine(queries, points)
    neighbor_ids = np.argsort(distances_km.round(9), axis=1, kind="stable")[
        :, :5
    ].tolist()
    expected = [
        (q, rank, p, float(distances_km[q, p]))
        for q, row in enumerate(neighbor_ids)
        for rank, p in enumerate(row, 1)
    ]
    assert_same_rows(
        neighbors_df.select("query_id", "neighbor_rank", "point_id", "distance_km"),
        expected,
    )


def test_proximity_links_give_exact_connected_components(spark):
    rng = np.random.default_rng(2)
    threshold_deg = np.degrees(0.25 / 6371)
    cluster = rng.uniform((0, 0), (0.0005, 0.0005), (300, 2))
    cluster[:2] = (0, 0), (0, 0.0005)
    points = np.vstack(
        [
            rng.uniform((-80, 33), (-79.94, 33.05), (600, 2)),
            # Three dense clusters: one pair just within the distance threshold and one pair just beyond it.
            cluster,
            cluster + (0, 0.0005 + 0.99999 * threshold_deg),
            cluster - (0, 0.0005 + 1.00001 * threshold_deg),
            [(179.9995, 5), (-179.9995, 5)],
        ]
    )
    adjacency = haversine(points, points) <= 0.25
    labels = np.arange(len(points))
    while (
        labels
        != (propagated_labels := np.where(adjacency, labels, len(points)).min(axis=1))
    ).any():
        labels = propagated_labels
    edges_df = proximity_links(
        make_df(spark, add_point_ids(points), POINT_SCHEMA), 0.25
    )
    assert edges_df.count() < 2 * len(points)
    assert dict(collect_tuples(connected_components(edges_df))) == {
        i: label for i, label in enumerate(labels) if i != label
    }


def test_variogram_is_exact_with_zero_tolerance(spark, medium_dir):
    sites_sql = """
        SELECT year, max([longitude, latitude]) FILTER (longitude + latitude IS NOT NULL) AS position, avg(ugm3)
        FROM daily WHERE parameter_code = '88101' GROUP BY year, site_id HAVING position IS NOT NULL"""
    years, coords, levels = map(
        np.array, zip(*run_sql(medium_dir, sites_sql), strict=True)
    )
    expected = [
        (int(year), distance_bin, *stats)
        for year in set(years)
        for distance_bin, stats in compute_exact_variogram(
            coords[years == year], levels[years == year]
        ).items()
    ]
    assert_same_rows(spatial_variogram(spark, medium_dir, tolerance=0), expected)


def test_variogram_is_within_tolerance_for_large_year_and_sparse_bins(spark):
    rng = np.random.default_rng(4)
    cluster_centers = rng.uniform((-83, 31), (-77, 36), (25, 2))
    coords = np.vstack(
        [
            rng.normal(cluster_centers[0], 0.03, (1200, 2)),
            rng.normal(cluster_centers[rng.integers(25, size=3400)], 0.08),
            rng.uniform((-83, 31), (-77, 36), (600, 2)),
        ]
    )
    # Three tight clusters on one meridian, plus an isolated site whose few pairs are the only ones in some bins.
    meridian_centers = np.repeat(
        [(-80, 30), (-80, 30.45), (-80, 33.6), (-80, 33.5), (-80, 34.6)],
        [700, 790, 5, 5, 1],
        axis=0,
    )
    rows, expected = [], {}
    for year, year_coords in (
        (2010, rng.normal(meridian_centers, 0.01)),
        (2011, coords),
    ):
        levels = (
            12
            + 3 * np.sin(year_coords).sum(axis=1)
            + rng.standard_t(4, len(year_coords))
        )
        rows += [
            (year, *row, level)
            for row, level in zip(
                add_point_ids(year_coords), levels.tolist(), strict=True
            )
        ]
        expected |= {
            (year, distance_bin): stats
            for distance_bin, stats in compute_exact_variogram(
                year_coords, levels
            ).items()
        }
    assert expected[2010, 2][0] == 10
    sites_df = make_df(spark, rows, f"year int, {POINT_SCHEMA}, level double")
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(semivariances(sites_df, tolerance=0.03))
    }
    assert actual == {
        key: pytest.approx(stats, rel=0.03) for key, stats in expected.items()
    }


def test_neighbor_join_avoids_partition_skew_for_collocated_sites(spark):
    coords = np.vstack(
        [
            np.tile((-80.0, 33.0), (300, 1)),
            np.random.default_rng(6).uniform(-60, 60, (600, 2)),
        ]
    )
    rows = [
        ("88101", datetime.date(2011, 1, 1), 1.0, f"{point_id:04}", *coord)
        for point_id, *coord in add_point_ids(coords)
    ]
    schema = "parameter_code string, obs_date date, value double, site_id string, longitude double, latitude double"
    pairs_df = join_nearest_neighbors(
        make_df(spark, rows, schema).repartition(12, "site_id"), k=5
    )
    partition_sizes = [
        n_rows
        for _, n_rows in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5 * 900
    assert max(partition_sizes) < 1.3 * 5 * 900 / 12
