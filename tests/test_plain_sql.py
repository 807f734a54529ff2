"""Compare job output with each job's reference SQL, run in DuckDB."""

import pytest

from airshed.jobs import get_all_jobs
from airshed.plain_sql import load_job_statements
from tests.comparison import assert_matches_sql

JOBS = get_all_jobs()
STATEMENTS = load_job_statements()


def assert_job_matches_sql(spark, job_name, data_dir):
    assert_matches_sql(JOBS[job_name](spark, data_dir), STATEMENTS[job_name], data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "attach_monitor_objective",
        "export_request_dry_run",
        "nearby_site_clusters",
        "nearest_sites",
        "stream_deduplicate",
    ],
)
def test_job_matches_sql_without_broadcasts(spark, awkward_dir, nothing_is_small, name):
    assert_job_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "clipped_baseline",
        "coordinate_conflicts",
        "objective_comparison",
        "spike_screening",
    ],
)
def test_job_matches_sql_with_groups_split_across_tasks(
    spark, awkward_dir, tiny_tasks, name
):
    assert_job_matches_sql(spark, name, awkward_dir)
