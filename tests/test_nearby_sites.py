"""Test nearest-site search on a network too large to broadcast. All locations are synthetic."""

import numpy as np

from airshed.operators import nearest
from airshed.plans.spatial.nearby_sites import nearest_other_sites
from airshed.scratch import materialize
from tests.comparison import assert_same_rows, haversine
from tests.rows import make_df


def test_dense_cluster_requires_no_extra_passes_over_sites(
    spark, monkeypatch, nothing_is_small
):
    def materialize_and_count(df, name):
        materialized_counts.append((df := materialize(df, name)).count())
        return df

    materialized_counts = []
    rng = np.random.default_rng(8)
    monkeypatch.setattr(nearest, "materialize", materialize_and_count)
    coords = np.vstack(
        [
            rng.normal((-80, 33), 0.001, (500, 2)),
            rng.uniform((-100, 25), (-70, 45), (900, 2)),
        ]
    )
    rows = [("88101", f"{i:04}", *coord) for i, coord in enumerate(coords.tolist())]
    sites_df = make_df(
        spark,
        rows,
        "parameter_code string, site_id string, longitude double, latitude double",
    )
    neighbor_ids = np.argsort(
        haversine(coords, coords).round(6), axis=1, kind="stable"
    )[:, 1:4]
    expected = [
        (f"{i:04}", rank, f"{neighbor_id:04}")
        for i, row in enumerate(neighbor_ids)
        for rank, neighbor_id in enumerate(row, 1)
    ]
    assert_same_rows(
        nearest_other_sites(sites_df).select("site_id", "neighbor_rank", "neighbor_id"),
        expected,
    )
    assert sum(materialized_counts) < 8 * len(rows)
