"""Tests for the variogram of a network with too many cell pairs to materialize. All sites are synthetic."""

import numpy as np

from airshed.plans.spatial import variogram
from airshed.scratch import materialize
from tests.comparison import assert_same_rows
from tests.rows import make_df


def test_per_task_aggregation_gives_same_variogram_without_materializing_pairs(
    spark, monkeypatch
):
    def materialize_spy(df, name):
        materialized_counts.append((df := materialize(df, name)).count())
        return df

    materialized_counts = []
    points = np.random.default_rng(9).uniform((-83, 31, 0), (-77, 36, 30), (600, 3))
    rows = [(2010 + i % 2, *point) for i, point in enumerate(points.tolist())]
    sites_df = make_df(
        spark, rows, "year int, longitude double, latitude double, level double"
    )
    expected_df = variogram.semivariances(sites_df)
    monkeypatch.setattr(variogram, "materialize", materialize_spy)
    monkeypatch.setattr(variogram, "MIN_TILE_PAIRS", 30)
    monkeypatch.setattr(variogram, "MIN_SITE_PAIRS", 0)
    assert_same_rows(variogram.semivariances(sites_df), expected_df)
    assert max(materialized_counts) <= len(rows)
