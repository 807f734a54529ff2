"""Tests that jobs with data-dependent logic also run on empty input tables."""

import pyarrow.parquet as pq
import pytest

from airshed.jobs import get_all_jobs
from airshed.sources.schemas import TABLE_SCHEMAS
from tests.rows import append_table_file

INCREMENTAL_TABLES = (
    "hourly_obs",
    "daily_obs",
    "source_archives",
    "monitor_lines",
    "speciation_obs",
    "model_output",
)
JOB_MODULES = (
    "loading",
    "spatial",
    "models",
    "selected",
    "screening",
    "alerts",
    "episodes",
)
JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if set(job.__module__.split(".")) & set(JOB_MODULES)
}


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        append_table_file(
            data_dir,
            name,
            (
                []
                if name in INCREMENTAL_TABLES
                else pq.read_table(f"{small_dir}/{name}.parquet")
            ),
        )
    return str(data_dir)


@pytest.mark.parametrize("name", [*JOBS])
def test_only_state_jobs_return_rows_on_empty_input(spark, empty_dir, name):
    rows = get_all_jobs()[name](spark, empty_dir).collect()
    assert bool(rows) == name.startswith("state_")
