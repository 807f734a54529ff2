"""Check the physical plan properties that jobs need in order to scale."""

import re

import pytest

from airshed.datasets import select_archives
from airshed.jobs import get_all_jobs
from airshed.plans.exports import requests
from airshed.sources.archives import filter_archive_versions
from airshed.sources.tables import Tables
from tests.comparison import get_physical_plan

JOBS = get_all_jobs()


@pytest.fixture
def plan(spark, small_dir):
    return lambda job_name: get_physical_plan(JOBS[job_name](spark, small_dir))


def count(operator: str, plan_text: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("convert_units", 0),
        ("county_filter_across_states", 0),
        ("export_loss_audit", 1),
        ("pm25_preferred_series", 1),
        ("pollutant_wide_table", 1),
        ("daily_from_hourly", 2),
        ("ozone_daily_max_8h", 2),
        ("pm25_three_year_summary", 2),
        ("pollutant_correlation", 2),
        ("reporting_gaps", 2),
        ("short_gap_fill", 2),
        ("site_trend", 2),
        ("stuck_instrument_runs", 2),
        ("unit_change_history", 2),
    ],
)
def test_plan_has_one_pruned_scan_per_table_expected_shuffles_and_no_python_udfs(
    plan, name, shuffles
):
    plan_text = plan(name)
    assert count("Exchange", plan_text) == shuffles
    scan_locations = re.findall(r"Location: .*_obs\.parquet", plan_text)
    assert len(scan_locations) == len(set(scan_locations)) > 0
    assert not re.search(
        "remark|method_name|Python|Cartesian|NestedLoop|SortMergeJoin", plan_text
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("county_filter_across_states", "StringEndsWith(county_code,19)"),
        ("ozone_daily_max_8h", "EqualTo(parameter_code,44201)"),
        ("speciation_mass_fractions", "In(parameter_code, [88101,88305,88307,88403])"),
        ("scan_monitor_objectives", "StringStartsWith(line_text,ME|)"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in re.search(r"PushedFilters: .*", plan(name))[0]


@pytest.mark.parametrize("name", ["top_sites_per_state", "stratified_audit_sample"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.fixture
def pushed_filters(spark):
    """Yield a function that returns the pushed-down filters for each scan of a table."""
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    yield lambda df, table: re.findall(
        rf"{table}\.parquet\]\nPushedFilters: (.*)", get_physical_plan(df)
    )
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_archive_filters_are_pushed_down(spark, small_dir, pushed_filters):
    archives_df = select_archives(
        Tables(spark, small_dir).read("source_archives"), "hourly", ["SO2"], [2011]
    )
    filters = pushed_filters(
        filter_archive_versions(archives_df, archives_df), "source_archives"
    )[0]
    assert (
        "StringContains(file_path,hourly_42401_)" in filters
        and "StringEndsWith(file_path,_2011.zip)" in filters
    )
    assert "GreaterThanOrEqual(archive_id" in filters


def test_request_parameter_and_state_filters_are_pushed_down(
    spark, small_dir, pushed_filters, monkeypatch
):
    monkeypatch.setattr(
        requests, "export_readings", lambda readings, *_, **__: readings
    )
    tables = Tables(spark, small_dir)
    state_requests_df = tables.read("export_requests").filter("size(state_list) > 0")
    matched_df = requests.run_requests(
        state_requests_df, tables.all_readings(), tables.catalog(), ""
    )
    for table in ("hourly_obs", "daily_obs"):
        (filters,) = pushed_filters(matched_df, table)
        assert (
            re.search(r"(In|EqualTo)\(parameter_code", filters)
            and "StringEndsWith(state_code" in filters
        )
