"""Test the Air Quality Index (AQI) and ozone design values."""

import datetime
from collections import defaultdict
from statistics import fmean

import pytest

from airshed.catalog import OZONE, PM10, PM25_FILTER
from airshed.plain_sql import load_job_statements
from airshed.plans.summaries.standards import (
    air_quality_index,
    daily_air_quality_index,
    compute_design_values,
    ozone_design_values,
)
from tests.comparison import assert_same_rows, connect_duckdb, run_sql
from tests.rows import make_df

OBS_DATE = datetime.date(2011, 7, 14)
DAILY_SCHEMA = "site_id string, parameter_code string, obs_date date, value double"


def test_aqi_at_and_between_breakpoints(spark):
    cases = [
        (PM25_FILTER, -2.0, 0, "good"),
        (PM25_FILTER, 9.09, 50, "good"),
        (PM25_FILTER, 9.1, 51, "moderate"),
        (PM25_FILTER, 35.9, 102, "unhealthy for sensitive groups"),
        (PM25_FILTER, 425.3, 699, "hazardous"),
        (PM10, 354.9, 200, "unhealthy"),
        (OZONE, 78.53, 126, "unhealthy for sensitive groups"),
        (OZONE, 106.0, 201, "very unhealthy"),
    ]
    daily_df = make_df(
        spark,
        [(str(value), code, OBS_DATE, value) for code, value, _, _ in cases],
        DAILY_SCHEMA,
    )
    aqi_df = air_quality_index(daily_df).select("site_id", "aqi", "category")
    assert_same_rows(
        aqi_df, [(str(value), aqi, category) for _, value, aqi, category in cases]
    )


def test_aqi_is_maximum_across_pollutants(spark):
    values = {OZONE: 78.0, PM25_FILTER: 35.9, PM10: float("inf"), "42401": 900.0}
    daily_df = make_df(
        spark,
        [("a", code, OBS_DATE, value) for code, value in values.items()],
        DAILY_SCHEMA,
    )
    assert_same_rows(
        air_quality_index(daily_df).select("aqi", "parameter_code", "n_parameters"),
        [(126, OZONE, 2)],
    )


def test_aqi_covers_every_site_day_with_supported_pollutant(spark, awkward_dir):
    ozone_rows = (
        connect_duckdb(awkward_dir)
        .sql(load_job_statements()["ozone_daily_max_8h"])
        .fetchall()
    )
    pm_rows = run_sql(
        awkward_dir,
        "SELECT site_id, obs_date FROM daily WHERE parameter_code IN ('88101', '81102')",
    )
    aqi_df = (
        daily_air_quality_index(spark, awkward_dir)
        .filter("aqi >= 0")
        .select("site_id", "obs_date")
    )
    assert_same_rows(aqi_df, {row[:2] for row in ozone_rows + pm_rows})


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_design_values(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    maxima_by_site_year = defaultdict(list)
    for site, date, _, ppb in (
        connect_duckdb(data_dir)
        .sql(load_job_statements()["ozone_daily_max_8h"])
        .fetchall()
    ):
        maxima_by_site_year[site, date.year].append(ppb)
    fourth_highest = {
        key: sorted(daily_maxima)[-4]
        for key, daily_maxima in maxima_by_site_year.items()
        if len(daily_maxima) >= 4
    }
    expected = []
    for (site, year), daily_maxima in maxima_by_site_year.items():
        window_values = [fourth_highest.get((site, year - lag)) for lag in range(3)]
        expected.append(
            (
                site,
                year,
                len(daily_maxima),
                window_values[0],
                None if None in window_values else fmean(window_values),
            )
        )
    assert_same_rows(
        ozone_design_values(spark, data_dir), [(*row, False) for row in expected]
    )


def test_valid_design_value_requires_75_percent_seasonal_and_90_percent_overall_completeness(
    spark,
):
    day_counts_by_site = {
        "valid": (75, 95, 100),
        "thin year": (74, 100, 100),
        "thin overall": (75, 94, 100),
        "new": (0, 100, 100),
    }
    rows = [
        (site, datetime.date(year, 4, 1) + datetime.timedelta(day), 50.0)
        for site, day_counts in day_counts_by_site.items()
        for year, n_days in enumerate(day_counts, 2010)
        for day in range(n_days)
    ]
    design_values_df = compute_design_values(
        make_df(spark, rows, "site_id string, obs_date date, max_mean double"),
        season_days=100,
    )
    assert_same_rows(
        design_values_df.filter("is_valid").select("site_id", "year"), [("valid", 2012)]
    )
