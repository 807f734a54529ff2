"""Tests for pairing sites to fit a covariance model. All readings are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from airshed.operators import large_groups
from airshed.operators.conversion import concentrations
from airshed.plans.models import kriging
from tests.rows import make_df, make_observation, readings


def test_skew_handling_applies_only_to_dense_cells_and_preserves_model(
    spark, catalog, monkeypatch
):
    values = np.random.default_rng(10).uniform(1, 9, (8, 9)).tolist()
    rows = [
        make_observation(
            f"2011-01-0{day}", value, f"45-019-{site}", longitude=-80 + site / 4
        )
        for site, series in enumerate(values)
        for day, value in enumerate(series, 1)
    ]
    series = kriging.SiteSeries(concentrations(readings(spark, rows, "daily"), catalog))
    with monkeypatch.context() as patch:
        patch.delattr(kriging, "number_rows")
        baseline_model = series.fit()["42401"]
    monkeypatch.setattr(large_groups, "ROWS_PER_TASK", 2)
    dense_cell_model = series.fit()["42401"]
    assert (baseline_model.mean, *baseline_model.covariance.sills) == pytest.approx(
        (dense_cell_model.mean, *dense_cell_model.covariance.sills)
    )


def test_only_series_used_by_target_location_are_replicated(spark, catalog, request):
    rows = [
        make_observation(
            "2011-01-01", 1.0 + site, f"45-019-{site}", longitude=-80 + site / 4
        )
        for site in range(30)
    ]
    series = kriging.SiteSeries(concentrations(readings(spark, rows, "daily"), catalog))
    schema_ddl = "parameter_code string, block int, longitude double, latitude double"
    target_df = make_df(spark, [("42401", 164, -79.9, 32.0)], schema_ddl)
    models = {
        "42401": kriging.KrigingModel(2.0, kriging.Covariance(100, 2, (0.1,) * 6))
    }
    expected = sorted(series.krige(target_df, models).collect())
    request.getfixturevalue("nothing_is_small")
    estimates_df = series.krige(target_df, models)
    assert (
        sorted(estimates_df.collect()) == expected
        and max(row.n_readings for row in expected) == 8
    )
    files = [
        pq.ParquetFile(file.removeprefix("file:")) for file in estimates_df.inputFiles()
    ]
    assert (
        sum(
            file.metadata.num_rows
            for file in files
            if "readings" in file.schema_arrow.names
        )
        == 8
    )
