"""Test streaming jobs with late data, restarts and replayed micro-batches."""

import pyarrow.parquet as pq
import pytest

from airshed.files import StoragePath
from airshed.jobs import get_all_jobs
from airshed.periods import Period
from airshed.plain_sql import load_job_statements, with_common_views
from airshed.scratch import new_scratch_path
from airshed.sinks import tables as sink_tables
from airshed.sinks.commits import CommitLog
from airshed.sinks.observation_store import ObservationStore
from airshed.sources.archives import read_zip_files
from airshed.sources.schemas import TABLE_SCHEMAS
from airshed.sources.tables import Tables
from airshed.streaming.alerts import collocated_alerts_job
from airshed.streaming.deduplication import distinct_readings_job
from airshed.streaming.episodes import ozone_episodes_job
from airshed.streaming.ingest import ingest_job
from airshed.streaming.means import site_means_job, state_days_job
from tests.awkward_tables import DAILY_HEADER
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import append_table_file, make_observation, make_zip
from tests.unzipped import deduplicate_archives

STREAMING_JOBS = {
    name: job for name, job in get_all_jobs().items() if name.startswith("stream_")
}


def simulate_crash_before_last_commit(folder):
    """Delete each checkpoint's latest commit, as if the query crashed between writing a batch and committing it."""
    for commits_dir in folder.glob("checkpoints/*/commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_incremental_output_matches_sql_after_crash_recovery(
    spark, awkward_dir, tmp_path, name
):
    input_dir = tmp_path / "feed"
    output_dir = tmp_path / "out"
    for table in ("pollutants", "unit_labels", "monitor_lines"):
        append_table_file(
            input_dir, table, pq.read_table(f"{awkward_dir}/{table}.parquet")
        )
    for part in range(3):
        for table in ("hourly_obs", "daily_obs"):
            append_table_file(
                input_dir,
                table,
                pq.read_table(f"{awkward_dir}/{table}.parquet/part-{part}.parquet"),
            )
        result_df = STREAMING_JOBS[name](spark, str(input_dir), str(output_dir))
        if part == 1:
            simulate_crash_before_last_commit(output_dir)
    assert_matches_sql(result_df, load_job_statements()[name], awkward_dir)


@pytest.mark.parametrize(
    "name",
    ["stream_latest_reading", "stream_collocated_alerts", "stream_ozone_episodes"],
)
def test_commit_reads_stay_bounded_and_scratch_dirs_are_removed(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(sink_tables, "CHANGES_PER_SNAPSHOT", 2)
    paths_per_read, original_read = [], CommitLog.read
    monkeypatch.setattr(
        CommitLog,
        "read",
        lambda self, paths, schema: paths_per_read.append(paths)
        or original_read(self, paths, schema),
    )
    scratch_dir = StoragePath(spark, new_scratch_path(spark, "any").rpartition("/")[0])
    initial_entries = scratch_dir.names()
    input_dir = tmp_path / "feed"
    for table in TABLE_SCHEMAS:
        append_table_file(
            input_dir,
            table,
            (
                []
                if table == "hourly_obs"
                else pq.read_table(f"{awkward_dir}/{table}.parquet")
            ),
        )
    for batch in range(6):
        ozone_fields = {"parameter_code": "44201", "poc": batch % 2}
        append_table_file(
            input_dir,
            "hourly_obs",
            [
                make_observation(
                    f"2011-01-01 0{batch // 2}:00", 80 + 30 * batch, **ozone_fields
                )
            ],
        )
        result_df = STREAMING_JOBS[name](spark, str(input_dir), f"{tmp_path}/out")
        if batch == 3:
            simulate_crash_before_last_commit(tmp_path / "out")
    assert max(map(len, paths_per_read)) <= 2
    assert len({file.rpartition("/")[0] for file in result_df.inputFiles()}) == 1
    assert sorted(scratch_dir.names()) == sorted(initial_entries)
    assert_matches_sql(result_df, load_job_statements()[name], input_dir)


def test_routes_invalid_and_late_rows_to_side_outputs(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    readings_stream = tables.arriving_readings(Period.HOURLY)
    cases = [
        (
            site_means_job(readings_stream, tables.catalog(), f"{tmp_path}/means"),
            "quarantine",
            "factored WHERE time_average = 'hourly' AND (dateon IS NULL OR NOT has_ugm3)",
        ),
        (
            distinct_readings_job(
                readings_stream, tables.objectives(), f"{tmp_path}/distinct"
            ),
            "quarantine",
            "readings WHERE time_average = 'hourly' AND dateon IS NULL",
        ),
        (
            state_days_job(readings_stream, tables.catalog(), f"{tmp_path}/days"),
            "late_rows",
            "hourly WHERE received_at > obs_date + INTERVAL 48 HOUR",
        ),
    ]
    for job, output_name, from_clause in cases:
        job.catch_up()
        expected_sql = with_common_views(
            f"SELECT site_id, parameter_code, poc FROM {from_clause}"
        )
        assert_matches_sql(
            job.read(output_name).select("site_id", "parameter_code", "poc"),
            expected_sql,
            awkward_dir,
        )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_reading_merges_two_episodes(spark, catalog, tmp_path):
    def process_batch(*hours_and_values):
        rows = [
            make_observation(f"2011-03-13 {hour:02}:00", ppb, parameter_code="44201")
            for hour, ppb in hours_and_values
        ]
        append_table_file(tmp_path, "hourly_obs", rows)
        readings_stream = Tables(spark, str(tmp_path)).arriving_readings(Period.HOURLY)
        episodes_df = ozone_episodes_job(
            readings_stream, catalog, f"{tmp_path}/out"
        ).catch_up()
        return episodes_df.selectExpr(
            "hour(first_start)", "hour(last_start)", "n_hours", "peak_ppb"
        )

    assert_same_rows(
        process_batch((1, 80), (2, 75), (4, 70), (8, 90)),
        [(1, 2, 2, 80.0), (8, 8, 1, 90.0)],
    )
    assert_same_rows(process_batch((5, 71)), [(1, 8, 4, 90.0)])
    assert_same_rows(process_batch((0, 71), (2, 95)), [(0, 8, 5, 95.0)])


def test_alert_is_raised_updated_and_retracted(spark, catalog, tmp_path):
    def process_batch(*pocs_and_values):
        rows = [
            make_observation(value=value, poc=poc, unit_label="ug/m3")
            for poc, value in pocs_and_values
        ]
        append_table_file(tmp_path, "hourly_obs", rows)
        readings_stream = Tables(spark, str(tmp_path)).arriving_readings(Period.HOURLY)
        alerts_df = collocated_alerts_job(
            readings_stream, catalog, f"{tmp_path}/out"
        ).catch_up()
        return alerts_df.select("n_instruments", "low_value", "high_value")

    assert_same_rows(process_batch((1, 10), (2, 4)), [(2, 4.0, 10.0)])
    assert_same_rows(process_batch((3, 11)), [(3, 4.0, 11.0)])
    assert_same_rows(process_batch((2, 16)), [])


def test_ingest_loads_each_path_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path
):
    archives = pq.read_table(f"{awkward_dir}/source_archives.parquet").sort_by(
        "archive_id"
    )

    def run_ingest():
        archives_stream = Tables(spark, str(tmp_path)).stream("source_archives")
        return ingest_job(
            archives_stream, ObservationStore(spark, f"{tmp_path}/store"), str(tmp_path)
        ).catch_up()

    for batch in (archives[:1], archives[1:9], archives[9:]):
        append_table_file(tmp_path, "source_archives", batch)
        run_ingest()
    simulate_crash_before_last_commit(tmp_path)
    assert_same_rows(
        run_ingest(),
        [archive.load_counts() for archive in deduplicate_archives(awkward_dir)],
    )
    assert len(list(tmp_path.glob("store/commit=*"))) == 3


def test_ingest_streams_new_zip_files_from_directory(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    store = ObservationStore(spark, f"{tmp_path}/store")
    job = ingest_job(
        read_zip_files(spark, f"{tmp_path}/drop", streaming=True), store, str(tmp_path)
    )
    (query,) = job.start(processingTime="1 second")
    try:
        for year in (2011, 2012):
            content = (
                f"{DAILY_HEADER}\n1,2,3,88101,1,32,-80,Particles,{year}-01-01,5,ug/m3"
            )
            (tmp_path / "download").write_bytes(make_zip({"a.csv": content}))
            (tmp_path / "download").rename(tmp_path / f"drop/daily_88101_{year}.zip")
            query.processAllAvailable()
    finally:
        query.stop()
    job.catch_up()
    loaded_df = store.observations(Period.DAILY).select(
        "pollutant_group", "year", "site_id", "arithmetic_mean"
    )
    assert_same_rows(
        loaded_df, [("PM25_FRM", year, "010020003", 5.0) for year in (2011, 2012)]
    )
