"""Tests that task count, rather than task size, grows with the input. All readings are synthetic."""

import re
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrameWriter

from airshed import tasks
from airshed.jobs import get_all_jobs
from airshed.plans.exports import export
from airshed.session import applied_settings, get_shuffle_partitions
from airshed.sources.tables import Tables
from tests.comparison import get_physical_plan
from tests.rows import make_archive_rows, append_table_file, make_observation, make_zip

JOBS = get_all_jobs()
N_SITES, HOURS = 16, range(6, 18)
N_READINGS = N_SITES * len(HOURS)
HEADER = (
    "State Code,County Code,Site Num,Parameter Code,POC,Latitude,Longitude,"
    "Date Local,Time Local,Sample Measurement,Units of Measure"
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, catalog) -> str:
    """Write input tables with duplicated, constant hourly ozone readings and one SO2 archive per site."""
    folder = tmp_path_factory.mktemp("network")
    sites = range(N_SITES)
    starts = [f"2011-07-14 {hour:02}:00" for hour in HOURS]
    ozone = [
        make_observation(start, 40.0, f"45-019-{site}", parameter_code="44201")
        for site in sites
        for start in starts
    ]
    append_table_file(folder, "hourly_obs", 2 * ozone)
    append_table_file(folder, "daily_obs", [])
    append_table_file(
        folder,
        "monitor_lines",
        [(site, f"ME|I|45|019|{site}|44201|1|OTHER") for site in sites],
    )
    append_table_file(folder, "pollutants", catalog.pollutants.toArrow())
    append_table_file(folder, "unit_labels", catalog.units.toArrow())
    for site in sites:
        lines = [
            f"45,019,{site},42401,1,{30 + site},-80,{start.replace(' ', ',')},1,ppb"
            for start in starts
        ]
        archive = f"sender{site}/hourly_42401_2011.zip", make_zip(
            {"so2.csv": "\n".join([HEADER, *lines])}
        )
        append_table_file(
            folder, "source_archives", make_archive_rows([archive], first_id=site)
        )
    return str(folder)


@pytest.fixture(autouse=True)
def input_is_large(spark, monkeypatch):
    monkeypatch.setattr(tasks, "SCAN_BYTES", 2048)
    monkeypatch.setattr(tasks, "PARTITION_BYTES", 400)
    monkeypatch.setattr(tasks, "MERGED_BYTES", 1)
    with applied_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        yield


def count_write_tasks(files: Iterable) -> int:
    return 1 + max(int(re.search(r"/part-(\d+)", str(file))[1]) for file in files)


def test_limit_task_size_keeps_stricter_settings_and_restores_config(spark, data_dir):
    config_key = "spark.sql.files.maxPartitionBytes"
    df = Tables(spark, data_dir).read("hourly_obs")
    for session_value, expected in (("1k", "1024"), ("128MB", "2048")):
        with applied_settings(spark, {config_key: session_value}):
            original_config = spark.conf.getAll
            with tasks.limit_task_size(df):
                assert spark.conf.get(config_key) == expected
                assert (
                    get_shuffle_partitions(spark) * tasks.PARTITION_BYTES
                    >= tasks.estimate_input_bytes(df)
                    > 2048
                )
            assert spark.conf.getAll == original_config


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("stream_deduplicate", N_READINGS),
        ("stuck_instrument_runs", N_SITES),
        ("repeated_readings", N_READINGS),
        ("ozone_daily_max_8h", N_SITES),
        ("daily_air_quality_index", N_SITES),
    ],
)
def test_large_input_uses_more_tasks_than_session_shuffle_partitions(
    spark, data_dir, name, n_rows
):
    result_df = JOBS[name](spark, data_dir)
    rows = result_df.collect()
    assert len(rows) == len(set(rows)) == n_rows
    assert count_write_tasks(result_df.inputFiles()) > get_shuffle_partitions(spark)


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("archives_to_input_tables", N_SITES),
        ("hourly_archive_ingest", N_READINGS),
        ("regional_amet_job", N_READINGS),
        ("reissued_archive_refresh", N_READINGS),
    ],
)
def test_archives_of_one_dataset_are_parsed_in_parallel(
    spark, data_dir, tmp_path, name, n_rows
):
    rows = JOBS[name](spark, data_dir, str(tmp_path)).collect()
    assert len(rows) == len(set(rows)) == n_rows
    assert count_write_tasks(
        tmp_path.glob("**/table=lines/**/part-*")
    ) > get_shuffle_partitions(spark)


def test_repartition_applies_only_to_large_scan_tasks_and_spreads_skewed_key(spark):
    df = spark.range(0, 160, numPartitions=16).selectExpr("id DIV 1000 AS key")
    assert tasks.repartition_if_marked(tasks.Scan(160, 10).mark(df), ["key"]) is df
    repartitioned_df = tasks.repartition_if_marked(
        tasks.Scan(10**9, 10**8).mark(df), ["key"]
    )
    sizes = [
        row["count"]
        for row in repartitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 160 and max(sizes) <= 80


def assert_repartitioned_before_averaging(spark, data_dir, monkeypatch, name):
    plans, original_write_csv = [], export.write_csv

    def write_csv_spy(lines_df, *args):
        plans.append(get_physical_plan(lines_df))
        return original_write_csv(lines_df, *args)

    monkeypatch.setattr(export, "write_csv", write_csv_spy)
    baseline_rows = sorted(JOBS[name](spark, data_dir).collect())
    monkeypatch.setattr(tasks, "SCAN_ROWS", N_READINGS)
    assert (
        sorted(JOBS[name](spark, data_dir).collect()) == baseline_rows
        and len(baseline_rows) == N_READINGS
    )
    assert [
        bool(re.search(r"hashpartitioning\(.*scan_task", plan)) for plan in plans
    ] == [False, True]


@pytest.mark.parametrize("name", ["hourly_archive_ingest", "reissued_archive_refresh"])
def test_parsed_lines_are_written_with_concurrent_file_writers(
    spark, tmp_path, monkeypatch, name
):
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        if path.endswith("table=lines"):
            writer_limits.append(
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        original_parquet(writer, path)

    # Every other line deliberately has too few fields, so rows alternate between two output partitions.
    lines = [
        f"45,019,1,42401,1,30,-80,2011-07-14,{hour:02}:00,1,ppb\n45,019"
        for hour in HOURS
    ]
    archive = "sender/hourly_42401_2011.zip", make_zip(
        {"so2.csv": "\n".join([HEADER, *lines])}
    )
    append_table_file(
        tmp_path, "source_archives", make_archive_rows([archive, archive])
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    rows = JOBS[name](spark, str(tmp_path)).collect()
    assert sorted(row.time_local for row in rows) == [f"{hour:02}:00" for hour in HOURS]
    assert min(writer_limits) > 2


def test_task_count_scales_with_loaded_row_count_regardless_of_compression(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(tasks, "PARTITION_BYTES", 2**30)
    monkeypatch.setattr(tasks, "PARTITION_ROWS", len(HOURS))
    result_df = JOBS["regional_amet_job"](spark, data_dir)
    assert len(set(result_df.collect())) == N_READINGS
    assert count_write_tasks(result_df.inputFiles()) > get_shuffle_partitions(spark)


def assert_moving_monitor_not_grouped_in_one_task(
    spark, catalog, folder, monkeypatch, name, n_lines
):
    """Assert that aggregation of a moving monitor's readings is spread across tasks.

    The monitor reports several times an hour, always from a new position, and its readings fill one row group.
    """
    observations = [
        make_observation(
            f"2011-07-14 {HOURS[i % len(HOURS)]:02}:00", longitude=-80 + i / 1024
        )
        for i in range(N_READINGS)
    ]
    append_table_file(folder, "hourly_obs", observations)
    append_table_file(folder, "monitor_lines", [(1, "ME|I|45|019|0003|42401|1|OTHER")])
    append_table_file(folder, "pollutants", catalog.pollutants.toArrow())
    append_table_file(folder, "unit_labels", catalog.units.toArrow())
    dataframe_cls = type(spark.range(0))
    groups_per_task = []
    original_group_by = dataframe_cls.groupBy

    def group_by_spy(df, *keys):
        if "scan_task" in df.columns:
            groups_df = df.selectExpr("spark_partition_id() AS task", *keys).distinct()
            groups_per_task.extend(
                row["count"]
                for row in original_group_by(groups_df, "task").count().collect()
            )
        return original_group_by(df, *keys)

    monkeypatch.setattr(dataframe_cls, "groupBy", group_by_spy)
    monkeypatch.setattr(tasks, "SCAN_ROWS", N_READINGS // 2)
    lines = JOBS[name](spark, str(folder)).collect()
    assert len(lines) == len(set(lines)) == n_lines
    assert max(line.longitude for line in lines) == observations[-1]["longitude"]
    assert max(groups_per_task) <= N_READINGS // 4


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [("reissued_archive_refresh", N_READINGS), ("archive_extract", N_SITES)],
)
def test_archives_are_selected_in_parallel_when_too_many_to_broadcast(
    spark, data_dir, tmp_path, nothing_is_small, name, n_rows
):
    with applied_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = JOBS[name](spark, data_dir, str(tmp_path)).collect()
    assert len(rows) == len(set(rows)) == n_rows
    assert count_write_tasks(
        tmp_path.glob("**/table=findings/part-*")
    ) > get_shuffle_partitions(spark)
