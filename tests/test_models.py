"""Validate fitted models against exact solutions, ground truth and held-out data."""

import datetime
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.catalog import OZONE
from airshed.functions.units import Unit
from airshed.operators.conversion import concentrations
from airshed.operators.readings import to_readings
from airshed.periods import Period
from airshed.plain_sql import with_common_views
from airshed.plans.models import apportionment, kriging
from airshed.plans.models.covariance import Covariance
from airshed.plans.models.diurnal_types import (
    diurnal_shape_clusters,
    cluster_diurnal_shapes,
)
from airshed.plans.models.effects import site_and_day_effects
from airshed.plans.models.forecast import forecast_ozone, ozone_six_hour_forecast
from airshed.plans.models.objective_proposals import (
    monitor_features,
    objective_classifier,
    propose_objectives,
)
from airshed.sources.tables import Tables
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    haversine,
    run_sql,
    collect_tuples,
)
from tests.rows import append_table_file, make_df, make_observation, readings

NEW_YEARS_DAY = datetime.date(2012, 1, 1)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_effects_match_closed_form_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = run_sql(
        data_dir,
        "SELECT site_id, obs_date, value FROM site_days WHERE parameter_code = '88101'",
    )
    (sites, site_idx), (_, day_idx) = (
        np.unique([row[col_idx] for row in rows], return_inverse=True)
        for col_idx in (0, 1)
    )
    values = np.array([row[2] for row in rows])
    effect_idx = np.stack([site_idx, len(sites) + day_idx])
    normal_matrix = np.eye(effect_idx.max() + 1)
    rhs = np.zeros(effect_idx.max() + 1)
    np.add.at(normal_matrix, (effect_idx[:, None], effect_idx[None]), 1)
    np.add.at(rhs, effect_idx.ravel(), np.tile(values - values.mean(), 2))
    effects = np.linalg.solve(normal_matrix, rhs)
    expected = [
        (
            str(site_id),
            int(np.sum(site_idx == i)),
            float(values[site_idx == i].mean()),
            float(values.mean() + effects[i]),
        )
        for i, site_id in enumerate(sites)
    ]
    assert_same_rows(site_and_day_effects(spark, data_dir), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_diurnal_clusters_have_low_within_cluster_variance(spark, test_data, scale):
    hourly_means_sql = """
        SELECT site_id, list(mean ORDER BY hour) AS means
        FROM (
            SELECT site_id, hour(dateon) AS hour, avg(ppb) AS mean
            FROM hourly WHERE parameter_code = '44201' GROUP BY ALL
        )
        GROUP BY site_id HAVING len(means) = 24 AND avg(mean) > 0"""
    profiles_by_site = {
        site: np.array(means) / np.mean(means)
        for site, means in run_sql(test_data / scale, hourly_means_sql)
    }
    sites, clusters, distances = map(
        np.array,
        zip(*collect_tuples(diurnal_shape_clusters(spark, str(test_data / scale)))),
    )
    assert sorted(sites) == sorted(profiles_by_site)
    assert set(clusters) == {0, 1, 2, 3}
    profiles = np.array([profiles_by_site[site] for site in sites])
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(sites)), clusters]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.95
    assert np.sum(distances**2) <= 0.5 * np.sum((profiles - profiles.mean(axis=0)) ** 2)


def test_fewer_sites_than_clusters(spark):
    profiles_df = make_df(
        spark,
        [("a", [1.0] * 24), ("b", [1.0] * 24)],
        "site_id string, profile array<double>",
    )
    assert_same_rows(
        cluster_diurnal_shapes(profiles_df), [("a", 0, 0.0), ("b", 0, 0.0)]
    )


def test_forecast_outperforms_persistence_baseline(spark, medium_dir):
    forecast_df = ozone_six_hour_forecast(spark, medium_dir)
    lagged_pairs_sql = """
        WITH ozone AS (
            SELECT site_id, clock_hour, avg(ppb) AS ppb FROM hourly WHERE parameter_code = '44201' GROUP BY ALL
        )
        SELECT a.site_id, a.clock_hour AS dateon, a.ppb AS actual_ppb, b.ppb AS earlier_ppb
        FROM ozone AS a JOIN ozone AS b ON a.site_id = b.site_id AND b.clock_hour = a.clock_hour - INTERVAL 6 HOUR
        WHERE year(a.clock_hour) >= 2012"""
    assert_matches_sql(
        forecast_df.drop("forecast_ppb"),
        with_common_views(lagged_pairs_sql),
        medium_dir,
    )
    actual, lagged, forecast = np.array(
        collect_tuples(forecast_df.drop("site_id", "dateon"))
    ).T
    assert np.abs(forecast - actual).mean() <= 0.6 * np.abs(lagged - actual).mean()


def test_forecast_does_not_leak_future_data(spark, medium_dir):
    ozone_df = Tables(spark, medium_dir).concentrations(
        Period.HOURLY, OZONE, unit=Unit.PPB
    )
    perturbed_df = ozone_df.withColumn(
        "value", F.expr("IF(dateon > TIMESTAMP_NTZ '2011-12-31 18:00:00', 150, value)")
    )
    original_forecast, perturbed_forecast = (
        collect_tuples(
            forecast_ozone(df, NEW_YEARS_DAY)
            .filter("dateon = TIMESTAMP_NTZ '2012-01-01'")
            .select("site_id", "forecast_ppb")
        )
        for df in (ozone_df, perturbed_df)
    )
    assert original_forecast
    assert_same_rows(perturbed_forecast, original_forecast)


def test_forecast_falls_back_to_persistence_without_training_data(spark, catalog):
    readings_df = readings(
        spark,
        [
            make_observation("2012-05-01 00:00", 30),
            make_observation("2012-05-01 06:00", 50),
        ],
    )
    forecast_df = forecast_ozone(
        concentrations(readings_df, catalog, Unit.PPB), NEW_YEARS_DAY
    )
    assert_same_rows(forecast_df.drop("site_id", "dateon"), [(50.0, 30.0, 30.0)])


def test_objective_classifier_outperforms_majority_class_baseline(spark, test_data):
    monitors_sql = """
        SELECT DISTINCT site_id, parameter_code, poc, monitor_objective
        FROM factored LEFT JOIN objectives USING (site_id, parameter_code, poc)
        WHERE time_average = 'hourly' AND pollutant_name IS NOT NULL"""
    all_monitors = run_sql(test_data / "sf0.1", monitors_sql)
    monitors_to_predict = {
        row for row in all_monitors if row[0][-1] in "01" or row[3] is None
    }
    train_label_counts = Counter(
        row[3] for row in all_monitors if row not in monitors_to_predict
    )
    predictions = collect_tuples(objective_classifier(spark, str(test_data / "sf0.1")))
    assert_same_rows([row[:4] for row in predictions], monitors_to_predict)
    assert {row[4] for row in predictions} <= set(train_label_counts)
    y_true, y_pred = np.array([row[3:] for row in predictions if row[3] is not None]).T
    assert (
        np.mean(y_true == y_pred)
        >= np.mean(y_true == train_label_counts.most_common(1)[0][0]) + 0.3
    )


def test_held_out_labels_do_not_affect_predictions(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    features_df = monitor_features(tables.readings(Period.HOURLY), tables.catalog())
    is_held_out = F.col("site_id") < "3"
    masked_objective = F.when(is_held_out, "SOMETHING ELSE").otherwise(
        F.col("monitor_objective")
    )
    predictions_df, masked_predictions_df = (
        propose_objectives(features_df, objectives_df, is_held_out).drop(
            "known_objective"
        )
        for objectives_df in (
            tables.objectives(),
            tables.objectives().withColumn("monitor_objective", masked_objective),
        )
    )
    assert_same_rows(masked_predictions_df, predictions_df)
    untrained_predictions_df = propose_objectives(
        features_df, tables.objectives(), held_out=F.lit(True)
    )
    assert collect_tuples(
        untrained_predictions_df.select("predicted_objective").distinct()
    ) == [(None,)]


def test_objective_classifier_learns_all_forty_classes(spark):
    rng = np.random.default_rng(8)
    centroids = rng.normal(size=(40, 6))
    rows = [
        (
            str(i),
            OZONE,
            1,
            rng.normal(centroids[i % 40], 0.02).tolist(),
            f"aim {i % 40}",
        )
        for i in range(480)
    ]
    schema = "site_id string, parameter_code string, poc int, features array<double>, monitor_objective string"
    monitors_df = make_df(spark, rows, schema)
    predictions_df = propose_objectives(
        monitors_df.drop("monitor_objective"),
        monitors_df,
        held_out=F.col("site_id").cast("int") < 40,
    )
    assert_same_rows(
        predictions_df.select("site_id", "predicted_objective"),
        [(str(i), f"aim {i}") for i in range(40)],
    )


def test_apportionment_recovers_known_sources(spark):
    rng = np.random.default_rng(5)
    profiles = np.array(
        [[5, 0, 1, 0, 2, 0], [0, 1, 0, 4, 2, 0], [0, 0, 3, 1, 0, 2]], dtype=float
    )
    strengths = rng.lognormal(0, 0.8, (1500, 3)) * (rng.random((1500, 3)) < 0.7)
    amounts = strengths @ profiles * rng.normal(1, 0.03, (1500, 6))
    is_measured = rng.random(amounts.shape) > 0.05
    rows = [
        (i, NEW_YEARS_DAY, *np.where(is_measured[i], amounts[i], None))
        for i in range(len(amounts))
    ]
    samples_df = make_df(
        spark,
        rows,
        f"site_id int, obs_date date, {', '.join(f's{i} double' for i in range(6))}",
    )

    model = apportionment.fit_sources(samples_df)
    fitted_profiles, true_profiles = (
        m / np.linalg.norm(m, axis=1, keepdims=True)
        for m in (model.profiles * model.medians, profiles)
    )
    cosine_similarity = true_profiles @ fitted_profiles.T
    assert cosine_similarity.max(axis=1).min() > 0.98
    result_df = apportionment.compute_source_contributions(samples_df, model).sort(
        "site_id", "source"
    )
    contributions = np.array(collect_tuples(result_df.select("contribution"))).reshape(
        -1, 3
    )[:, cosine_similarity.argmax(axis=1)]
    expected = strengths * (is_measured @ profiles.T)
    assert np.abs(contributions - expected).sum() < 0.1 * expected.sum()


def test_source_contributions_sum_to_measured_mass(spark, medium_dir):
    codes = tuple(apportionment.SPECIES.values())
    total_mass_sql = f"SELECT site_id, obs_date, sum(value) FROM site_days WHERE parameter_code IN {codes} GROUP BY ALL"
    masses = run_sql(medium_dir, total_mass_sql)
    by_sample = apportionment.source_apportionment(spark, medium_dir).groupBy(
        "site_id", "obs_date"
    )
    contribution_stats = {
        row[:2]: row[2:]
        for row in collect_tuples(
            by_sample.agg(F.sum("contribution"), F.min("contribution"))
        )
    }
    assert contribution_stats.keys() == {row[:2] for row in masses}
    assert (
        min(min_contribution for _, min_contribution in contribution_stats.values())
        >= 0
    )
    assert (
        np.median(
            [
                abs(contribution_stats[site, day][0] / mass - 1)
                for site, day, mass in masses
                if mass > 0
            ]
        )
        < 0.1
    )


def test_source_model_predicts_masked_species(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    speciation_df = concentrations(
        to_readings(tables.read("speciation_obs"), Period.DAILY), tables.catalog()
    )
    samples_df = apportionment.pivot_species_samples(speciation_df)
    is_held_out = F.dayofmonth("obs_date") <= 7
    model = apportionment.fit_sources(samples_df.filter(~is_held_out))
    amounts = np.array(
        collect_tuples(samples_df.filter(is_held_out).select(model.species)),
        dtype=float,
    )
    errors, baseline_errors = [], []
    for species_idx, measured in enumerate((amounts / model.medians).T):
        strengths, _, _ = model.solve(
            np.where(np.arange(len(model.species)) == species_idx, np.nan, amounts)
        )
        errors.append(
            np.nanmedian(abs(strengths @ model.profiles[:, species_idx] - measured))
        )
        baseline_errors.append(np.nanmedian(abs(1 - measured)))
    assert np.mean(errors) < 0.8 * np.mean(baseline_errors)


def test_kriging_matches_direct_ordinary_kriging_solution(spark, catalog):
    # Start on the last day of a time block so the readings span a block boundary.
    first_day = datetime.date(1970, 1, 1) + datetime.timedelta(
        165 * kriging.BLOCK_DAYS - 1
    )
    coords = np.array([(-80.0, 32.0), (-80.4, 32.3), (-79.5, 32.6)])
    site_idx, day_idx, values = np.array(
        [(0, 0, 10), (0, 2, 14), (1, 1, 20), (2, 0, 5), (2, 1, 8)]
    ).T
    rows = [
        make_observation(
            f"{first_day + datetime.timedelta(int(d))}",
            float(v),
            f"1-1-{s}",
            unit_label="ug/m3",
        )
        | dict(zip(("longitude", "latitude"), coords[s], strict=True))
        for s, d, v in zip(site_idx, day_idx, values, strict=True)
    ]
    series = kriging.SiteSeries(concentrations(readings(spark, rows, "daily"), catalog))
    schema = "parameter_code string, block int, longitude double, latitude double"
    targets_df = make_df(
        spark, [("42401", block, -80.1, 32.2) for block in (164, 165, 166)], schema
    )
    covariance = Covariance(100, 2, (0.1, 0.05, 0.2, 0.02, 0.03, 0.01))
    predictions = {
        row.obs_date: row
        for row in series.krige(
            targets_df, {"42401": kriging.KrigingModel(2.0, covariance)}
        ).collect()
    }
    assert len(predictions) == 3 * kriging.BLOCK_DAYS
    assert sorted(
        (date - first_day).days for date, row in predictions.items() if row.n_readings
    ) == list(range(-3, 6))
    for row in (row for row in predictions.values() if not row.n_readings):
        assert (row.estimate, row.log_std**2) == pytest.approx(
            (np.expm1(2), sum(covariance.sills))
        )

    kriging_matrix = np.ones((6, 6))
    kriging_matrix[5, 5] = 0
    kriging_matrix[:5, :5] = covariance(
        haversine(coords[site_idx], coords[site_idx]),
        abs(day_idx[:, None] - day_idx),
        site_idx[:, None] == site_idx,
    )
    for target_day in (0, 1):
        rhs = np.append(
            covariance(
                haversine([(-80.1, 32.2)], coords[site_idx])[0],
                abs(day_idx - target_day),
                False,
            ),
            1,
        )
        weights = np.linalg.solve(kriging_matrix, rhs)
        row = predictions[first_day + datetime.timedelta(target_day)]
        assert row.estimate == pytest.approx(
            np.expm1(weights[:5] @ np.log1p(values)), rel=1e-4
        )
        assert row.log_std**2 == pytest.approx(
            sum(covariance.sills) - weights @ rhs, rel=1e-4
        )
        assert row.lower_95 < row.estimate < row.upper_95


def test_covariance_fit_recovers_parameters_from_variogram():
    true_cov = Covariance(200, 2, (0.1, 0.05, 0.2, 0.02, 0.03, 0.01))
    lag_km, lag_days = (
        axis.ravel()
        for axis in np.meshgrid([0.0, 5, 20, 60, 150, 400, 900], np.arange(4.0))
    )
    fitted_cov = Covariance.fit(
        lag_km,
        lag_days,
        lag_km == 0,
        sum(true_cov.sills) - true_cov(lag_km, lag_days, lag_km == 0),
        np.ones_like(lag_km),
    )
    assert (fitted_cov.range_km, fitted_cov.range_days) == (200, 2)
    assert fitted_cov.sills == pytest.approx(true_cov.sills, abs=0.01)


def test_kriging_fit_recovers_long_range_from_clustered_sites(spark, catalog):
    rng = np.random.default_rng(9)
    coords = rng.normal(
        np.repeat(rng.uniform((-100, 25), (-70, 48), (25, 2)), 12, axis=0), 0.01
    )
    cov_matrix = 0.3 * np.exp(-haversine(coords, coords) / 400) + 0.02 * np.eye(
        len(coords)
    )
    rows = [
        make_observation(
            f"{NEW_YEARS_DAY + datetime.timedelta(7 * week)}",
            float(np.expm1(4 + log_residual)),
            f"1-1-{site_idx}",
        )
        | {
            "unit_label": "ug/m3",
            "longitude": coords[site_idx, 0],
            "latitude": coords[site_idx, 1],
        }
        for week in range(52)
        for site_idx, log_residual in enumerate(
            np.linalg.cholesky(cov_matrix) @ rng.normal(size=len(coords))
        )
    ]
    model = kriging.SiteSeries(
        concentrations(readings(spark, rows, "daily"), catalog)
    ).fit()["42401"]
    assert model.covariance.range_km == 400
    assert (model.mean, sum(model.covariance.sills)) == pytest.approx(
        (4, 0.32), abs=0.06
    )


def test_kriging_predicts_all_held_out_sites_with_calibrated_intervals(
    spark, medium_dir
):
    rows = kriging.kriging_cross_validation(spark, medium_dir).collect()
    valid_coords_sql = (
        "FROM daily WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 GROUP BY ALL"
    )
    expected = run_sql(
        medium_dir,
        f"SELECT parameter_code, site_id, count(DISTINCT obs_date) {valid_coords_sql}",
    )
    assert_same_rows([row[:3] for row in rows], expected)
    n_days, n_kriged, _, rmse, coverage = np.array(
        [row[2:] for row in rows if row.parameter_code == "88101"]
    ).T
    stddev_sql = "SELECT stddev(ln(1 + greatest(value, 0))) FROM site_days WHERE parameter_code = '88101'"
    assert (
        np.sqrt(np.average(rmse**2, weights=n_kriged))
        < 0.9 * run_sql(medium_dir, stddev_sql)[0][0]
    )
    assert 0.9 < np.average(coverage, weights=n_days) < 0.99


def test_kriged_grid_covers_cells_without_monitors_and_days_without_readings(
    spark, catalog, tmp_path
):
    observations = [("2011-01-01", -80.0, 32.5), ("2011-09-01", -74.0, 36.0)]
    rows = [
        make_observation(
            day,
            lon + 90,
            f"1-1-{lat}",
            parameter_code=code,
            longitude=lon,
            latitude=lat,
        )
        for day, lon, lat in observations
        for code in ("42401", OZONE)
    ]
    for name, table in (
        ("pollutants", catalog.pollutants.toArrow()),
        ("unit_labels", catalog.units.toArrow()),
    ):
        append_table_file(tmp_path, name, table)
    append_table_file(tmp_path, "daily_obs", rows)
    grid = kriging.space_time_kriging(spark, str(tmp_path)).collect()
    assert (
        len({row[:4] for row in grid}) == len(grid) == 2 * 35 * 4 * kriging.BLOCK_DAYS
    )
    assert len({row[:3] for row in grid if row.n_readings}) == 2 * 35


def test_kriged_grid_preserves_local_peak_between_site_clusters(
    spark, catalog, tmp_path
):
    clustered_sites = [
        (lon + i / 100, lat, 10.0)
        for lon in (-81.25, -78.75)
        for lat in (33.75, 36.25)
        for i in range(9)
    ]
    rows = [
        make_observation(
            f"2011-02-0{day}",
            value + day,
            f"1-1-{site_idx}",
            longitude=lon,
            latitude=lat,
        )
        for site_idx, (lon, lat, value) in enumerate(
            [*clustered_sites, (-80.4, 34.6, 1000.0)]
        )
        for day in range(1, 6)
    ]
    for name, table in (
        ("pollutants", catalog.pollutants.toArrow()),
        ("unit_labels", catalog.units.toArrow()),
    ):
        append_table_file(tmp_path, name, table)
    append_table_file(tmp_path, "daily_obs", rows)
    grid = (
        kriging.space_time_kriging(spark, str(tmp_path))
        .filter("obs_date = '2011-02-03'")
        .sort("estimate")
        .collect()
    )
    assert grid[-1].estimate > 2 * grid[0].estimate
    assert (grid[-1].longitude, grid[-1].latitude) == (-80.5, 34.5)


def test_kriged_grid_has_unique_keys_and_valid_intervals(spark, awkward_dir):
    rows = kriging.space_time_kriging(
        spark, awkward_dir, ["88101", "42401"], degrees=60
    ).collect()
    assert len({row[:4] for row in rows}) == len(rows) > 0
    assert all(
        0 <= row.lower_95 <= row.estimate <= row.upper_95 < np.inf for row in rows
    )
