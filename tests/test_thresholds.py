"""Boundary tests for each job's thresholds, with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from airshed.jobs import get_all_jobs
from tests.comparison import assert_same_rows
from tests.rows import append_table_file, make_observation

NEW_YEARS_EVE = datetime(2011, 12, 31, 20)


@pytest.fixture
def run(spark, catalog, tmp_path):
    def run_job(name: str, **tables):
        for table_name, rows in (
            {"pollutants": catalog.pollutants, "unit_labels": catalog.units}
        ).items():
            append_table_file(tmp_path, table_name, rows.toArrow())
        for table_name, rows in tables.items():
            append_table_file(tmp_path, table_name, rows)
        return get_all_jobs()[name](spark, str(tmp_path))

    return run_job


def hour(offset: int) -> datetime:
    return NEW_YEARS_EVE + timedelta(hours=offset)


def series(values: list[float | None], start_hour: int = 0, **overrides) -> list[dict]:
    """Build one hourly observation per value, in ug/m3 by default. Hour 4 is the first hour of the new year."""
    starts = (
        f"{hour(offset):%Y-%m-%d %H:%M}"
        for offset in range(start_hour, start_hour + len(values))
    )
    overrides = {"unit_label": "ug/m3"} | overrides
    return [
        make_observation(start, value, **overrides)
        for start, value in zip(starts, values, strict=True)
    ]


def test_spike_requires_over_six_scaled_mads_and_24_readings_per_month(run):
    # The median is 10 and the median absolute deviation (MAD) is 1, so the deviation threshold is 8.8956.
    inliers = [9.0] * 10 + [11.0] * 10
    rows = series([*inliers, 18.89, 1.11, 18.9, 1.1], 4) + series(
        [*inliers, 10.0, 99.0, -99.0], 4, poc=2
    )
    rows += series([10.0] * 30 + [99.0], 4, poc=3)
    spikes_df = run("spike_screening", hourly_obs=rows).select(
        "poc", "value", "month_median", "month_mad"
    )
    assert_same_rows(spikes_df, [(1, 18.9, 10.0, 1.0), (1, 1.1, 10.0, 1.0)])


def test_stuck_instrument_requires_six_consecutive_hours(run):
    values = [1.0] * 6 + [2.0] * 5 + [3.0] * 3 + [None] + [3.0] * 3 + [4.0] * 7
    rows = series(values) + series([0.5], 2) + series([4.5], 18)
    runs_df = run("stuck_instrument_runs", hourly_obs=rows).select(
        "run_start", "run_end", "n_hours", "value"
    )
    assert_same_rows(
        runs_df, [(hour(0), hour(5), 6, 1.0), (hour(19), hour(24), 6, 4.0)]
    )


def test_gap_fill_interpolates_only_gaps_up_to_three_hours(run):
    rows = series(
        [None, 0.0, None, None, None, 8.0, None, None, None, None, 1.0, None, 2.0, None]
    )
    filled_df = (
        run("short_gap_fill", hourly_obs=rows)
        .filter("is_filled")
        .select("dateon", "value")
    )
    assert_same_rows(
        filled_df, [(hour(2), 2.0), (hour(3), 4.0), (hour(4), 6.0), (hour(11), 1.5)]
    )


def test_eight_hour_window_requires_six_hours_and_is_assigned_to_start_date(run):
    ozone_fields = {"parameter_code": "44201", "unit_label": "ppb"}
    rows = series([10.0, 20.0, 30.0, 40.0, 50.0, 60.0, None, 140.0], 4, **ozone_fields)
    rows += series([90.0] * 5, 4, site="1-1-1", **ozone_fields)
    daily_max_df = run("ozone_daily_max_8h", hourly_obs=rows).select(
        "obs_date", "n_windows", "max_8h_ppb"
    )
    assert_same_rows(
        daily_max_df, [(date(2011, 12, 31), 2, 210 / 6), (date(2012, 1, 1), 2, 340 / 6)]
    )


def test_sigma_clipping_keeps_value_at_exactly_three_standard_deviations(run):
    # A single outlier among n equal values is sqrt(n) standard deviations from the mean.
    rows = series([0.0] * 9 + [10.0], site="1-1-1") + series(
        [0.0] * 10 + [10.0], site="1-1-2"
    )
    rows += series([0.0] * 10 + [10.0, 1000.0], site="1-1-3")
    baselines_df = run("clipped_baseline", hourly_obs=rows).select(
        "n_readings", "n_kept", "baseline", "n_rounds"
    )
    assert_same_rows(
        baselines_df, [(10, 10, 1.0, 0), (11, 10, 0.0, 1), (12, 10, 0.0, 2)]
    )


def test_reconciliation_tolerance_is_five_percent_of_daily_mean(run):
    means = {
        1: (105, 100),
        2: (105.01, 100),
        3: (100, 95),
        4: (-95, -100),
        5: (1, None),
        6: (None, 1),
    }
    hourly, daily = (
        [row for poc, pair in means.items() for row in series([pair[i]], poc=poc)]
        for i in (0, 1)
    )
    reconciled_df = run(
        "hourly_daily_reconciliation",
        hourly_obs=hourly,
        daily_obs=daily + series([1.0], 4, poc=5),
    )
    expected = [
        (1, "agree"),
        (2, "differ"),
        (3, "differ"),
        (4, "agree"),
        (5, "hourly_only"),
        (5, "daily_only"),
    ]
    assert_same_rows(reconciled_df.select("poc", "status"), expected)


def test_fusion_applies_residual_within_four_cell_radius(run):
    # The site is in cell (-160, 65), where its reading is 17 below the mean of the two valid model runs.
    cells = [
        (0, 0, 19.0),
        (0, 0, 21.0),
        (0, 0, -999.0),
        (4, 0, 25.0),
        (4, 1, 5.0),
        (0, -1, 5.0),
    ]
    model_rows = [
        (1, "42401", NEW_YEARS_EVE.date(), dx - 160, dy + 65, value)
        for dx, dy, value in cells
    ]
    fused_df = run(
        "model_observation_fusion", daily_obs=series([3.0]), model_output=model_rows
    )
    expected = [
        (-160, 65, 1, 3.0),
        (-156, 65, 1, 8.0),
        (-156, 66, 0, 5.0),
        (-160, 64, 1, 0.0),
    ]
    assert_same_rows(
        fused_df.select("cell_x", "cell_y", "n_sites", "fused_value"), expected
    )


@pytest.mark.parametrize(
    ("name", "total"),
    [
        ("reading_upsert", "count(*)"),
        ("stream_daily_windows_late_rows", "sum(n_on_time)"),
    ],
)
def test_rows_with_null_received_at_are_kept(run, name, total):
    assert (
        run(name, hourly_obs=series([1.0] * 10, received_at=None))
        .selectExpr(total)
        .first()[0]
        == 10
    )
