"""Test nearest-neighbor search across many tiles. All locations are synthetic."""

import numpy as np

from airshed.operators import nearest
from tests.comparison import assert_same_rows, haversine
from tests.rows import make_df


def test_knn_is_exact_across_tiles_and_splits_skewed_queries_into_areas(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest, "POINTS_PER_TILE", 20)
    monkeypatch.setattr(nearest, "QUERIES_PER_SEARCH", 30)
    rng = np.random.default_rng(7)
    meridian_points = np.column_stack([np.full(150, -90.0), rng.uniform(25, 45, 150)])
    global_points = rng.uniform((-180, -90), (180, 90), (300, 2))
    points = np.vstack(
        [rng.normal((-80, 33), 0.01, (200, 2)), meridian_points, global_points[:200]]
    )
    queries = np.vstack(
        [points[::5], np.tile(points[0], (200, 1)), global_points[200:]]
    )
    points_df, queries_df = (
        make_df(
            spark,
            [(i, *coord) for i, coord in enumerate(coords.tolist())],
            f"{id_col} int, longitude double, latitude double",
        )
        for coords, id_col in ((points, "point_id"), (queries, "query_id"))
    )
    neighbors_df = nearest.PointIndex(points_df, k=4).nearest(queries_df, ["query_id"])
    neighbor_ids = np.argsort(haversine(queries, points), axis=1)[:, :4].tolist()
    expected = [
        (query_id, rank, point_id)
        for query_id, row in enumerate(neighbor_ids)
        for rank, point_id in enumerate(row, 1)
    ]
    assert_same_rows(
        neighbors_df.select("query_id", "neighbor_rank", "point_id"), expected
    )
    assert (
        max(n_rows for _, n_rows in neighbors_df.groupBy("area").count().collect())
        <= 4 * 60
    )
