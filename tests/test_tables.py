"""Tests for tables that persist across runs."""

import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airshed.files import StoragePath
from airshed.operators.objectives import (
    get_header_fields,
    filter_record_type,
    get_first_objectives,
)
from airshed.periods import Period
from airshed.plain_sql import load_job_statements
from airshed.plans.loading.current_readings import CurrentReadings
from airshed.plans.loading.metadata import load_objectives
from airshed.scratch import new_scratch_path
from airshed.sinks.commits import CommitLog
from airshed.sinks.tables import AppendTable, KeyedTable
from airshed.sources.csv_observations import read_observations
from airshed.sources.schemas import MONITOR_LINES_SCHEMA
from airshed.sources.tables import Tables
from airshed.sources.text_files import read_lines
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import make_df, make_observation, readings

TABLE_SCHEMA = "key string, number int"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "a").startswith(checkpoint_dir)
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "a")


def test_commit_log_excludes_interrupted_and_conflicting_commits(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    with pytest.raises(InterruptedError), commit_log.new() as commit_dir:
        make_df(spark, [("lost", 0)], TABLE_SCHEMA).write.parquet(commit_dir)
        raise InterruptedError
    assert commit_log.latest() is None
    with pytest.raises(
        RuntimeError, match="Another writer"
    ), commit_log.new(), commit_log.new() as committed_dir:
        pass
    assert commit_log.done() == {0: committed_dir}


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), TABLE_SCHEMA)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append(make_df(spark, [("a", batch_id)], TABLE_SCHEMA), batch_id)
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])


def test_merge_applies_upserts_and_deletes_with_and_without_compaction(spark, tmp_path):
    changes = [
        ({"a": 1, "b": 1, "c": 1}, ""),
        ({"a": None}, "b"),
        ({"b": 3, "d": 3}, "cz"),
        ({}, "d"),
        ({"c": 5}, ""),
    ]
    table = KeyedTable(
        spark, str(tmp_path), make_df(spark, [], TABLE_SCHEMA).schema, ["key"]
    )
    expected = {}
    for batch_id, (upserts, deleted_keys) in enumerate(changes):
        deletes_df = make_df(spark, [(key,) for key in deleted_keys], "key string")
        table.merge(
            make_df(spark, upserts.items(), TABLE_SCHEMA), batch_id, delete=deletes_df
        )
        if batch_id in (1, 3):
            table.compact()
        expected = {
            key: number
            for key, number in (expected | upserts).items()
            if key not in deleted_keys
        }
        assert_same_rows(table.read(), expected.items())


def test_current_readings_are_independent_of_batching(spark, awkward_dir, tmp_path):
    readings_df = Tables(spark, awkward_dir).readings(Period.HOURLY)
    table = CurrentReadings(spark, str(tmp_path))
    for batch_id in (2, 0, 1, 2):
        table.merge(
            readings_df.filter(
                F.pmod(F.hash("measurement", "received_at"), F.lit(3)) == batch_id
            )
        )
    assert_matches_sql(
        table.read(), load_job_statements()["reading_upsert"], awkward_dir
    )
    quarantined_df = table.quarantined().drop("reason")
    assert_same_rows(
        quarantined_df,
        readings_df.filter("NOT valid_time").select(quarantined_df.columns).distinct(),
    )


def test_correction_rewrites_only_affected_month_partition(spark, tmp_path):
    table = CurrentReadings(spark, str(tmp_path))
    table.merge(
        readings(
            spark,
            [
                make_observation("2011-01-01 00:00", 1),
                make_observation("2011-02-01 00:00", 2),
            ],
        )
    )
    table.merge(
        readings(
            spark,
            [
                make_observation(
                    "2011-02-01 00:00", None, received_at=datetime.datetime(2012, 1, 1)
                )
            ],
        )
    )
    assert_same_rows(
        table.read().select(F.month("dateon"), "value"), [(1, 1.0), (2, None)]
    )
    assert [
        path.name for path in tmp_path.glob("readings/commit=00000001*/month*")
    ] == ["month_start=2011-02-01"]


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(marker_path):
        raise InterruptedError

    table = CurrentReadings(spark, str(tmp_path))
    table.merge(readings(spark, [make_observation(value=1)]))
    correction_df = readings(spark, [make_observation(value=2)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "touch", raise_interrupted)
        table.merge(correction_df)
    assert_same_rows(table.read().select("value"), [(1.0,)])
    table.merge(correction_df)
    assert_same_rows(table.read().select("value"), [(2.0,)])


def test_objective_table_is_reused_until_reloaded(spark, tmp_path):
    def load_from_lines(*lines, **options):
        objectives_df = load_objectives(
            make_df(spark, enumerate(lines), MONITOR_LINES_SCHEMA),
            str(tmp_path),
            **options,
        )
        return objectives_df.select("monitor_objective")

    assert_same_rows(
        load_from_lines("ME|I|1|2|3|42401|1|OLD", "ME|I|1|2|3|42401|x|BAD", "ME|I"),
        [("OLD",)],
    )
    quarantined_df = spark.read.parquet(
        f"{CommitLog(spark, str(tmp_path)).latest()}/quarantine"
    )
    assert_same_rows(
        quarantined_df.select("line_no", "reason"),
        [(1, "bad_poc"), (2, "too_few_fields")],
    )
    assert_same_rows(load_from_lines("ME|I|1|2|3|42401|1|NEW"), [("OLD",)])
    assert_same_rows(load_from_lines("ME|I|1|2|3|42401|1|NEW", reload=True), [("NEW",)])


def test_filter_record_type_includes_matching_header(spark):
    lines_df = make_df(
        spark,
        enumerate(["# ME|a", "# XS|a", "ME|1", "MEX|1", "me|1", "XS|1"]),
        MONITOR_LINES_SCHEMA,
    )
    assert_same_rows(
        filter_record_type(lines_df, "ME", with_header=True),
        [(0, "# ME|a"), (2, "ME|1")],
    )


def test_header_determines_field_order(spark):
    header = "# ME|Action|Parameter|POC|Monitor Objective|State Code|County Code|Site ID|Area"
    lines_df = make_df(
        spark,
        enumerate([header, "ME|I|42401|2|RURAL|45|19|3|North"]),
        MONITOR_LINES_SCHEMA,
    )
    assert_same_rows(
        get_first_objectives(lines_df, get_header_fields(lines_df)),
        [("450190003", "42401", 2, "RURAL", 1, 1)],
    )


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    (tmp_path / "monitors.txt").write_text(
        "".join(f"ME|I|1|2|{n * 7 % 50}|42401|1|{n}\n" for n in range(300))
    )
    first_objectives_df = get_first_objectives(
        read_lines(session, str(tmp_path / "monitors.txt"))
    )
    assert_same_rows(
        first_objectives_df.select("monitor_objective", "n_records"),
        [(str(n), 6) for n in range(50)],
    )

    (tmp_path / "a.csv").write_text(
        "POC,Site Num\n" + "".join(f"{n},x\n" for n in range(600)) + "POC,Site Num\n"
    )
    observations_df = read_observations(session, str(tmp_path)).select(
        "poc", "site_num"
    )
    assert_same_rows(
        observations_df, [*((n, "x") for n in range(600)), (None, "Site Num")]
    )
