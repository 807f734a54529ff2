"""Tests for export scan counts and edge-case handling. All readings are synthetic."""

import csv
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest

from airshed import tasks
from airshed.operators import layouts
from airshed.periods import Period
from airshed.plans.exports import export
from airshed.plans.exports.export import export_readings
from airshed.sources.tables import Tables
from tests.rows import append_table_file, make_observation, readings

VALID_ROWS = [
    make_observation(
        f"{year}-07-14 {hour:02}:00",
        float(hour),
        f"45-019-{site}",
        parameter_code=parameter,
    )
    for parameter in ("42401", "44201")
    for year in (2010, 2011)
    for site in (1, 2)
    for hour in range(6)
]
EDGE_CASE_ROWS = [
    *VALID_ROWS[:3],
    make_observation("2012-01-01 00:00", None, "45-019-1"),
    make_observation("2013-01-01 00:00", site="45-019-1", latitude=float("nan")),
    make_observation("2014-01-01 00:00", site_num=None),
    make_observation("2015-01-01 00:00", site="45-019-1", poc=None),
    make_observation(parameter_code=None),
    make_observation("2011-01-01 25:00", parameter_code="99999"),
    *2 * [make_observation("2011-01-01 24:00")],
    make_observation("2016-01-01 00:00", unit_label=None),
]
MONITOR_METADATA_ROWS = [
    (1, 'ME|I|45|019|1|42401|1|TWO\n"LINES"'),
    (2, "ME|I|45|019|2|44201|1|OTHER"),
]
MANY_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
}


@pytest.fixture
def tables_of(spark, catalog, tmp_path):
    def make_tables(rows) -> Tables:
        append_table_file(tmp_path, "hourly_obs", rows)
        append_table_file(tmp_path, "monitor_lines", MONITOR_METADATA_ROWS)
        append_table_file(tmp_path, "pollutants", catalog.pollutants.toArrow())
        append_table_file(tmp_path, "unit_labels", catalog.units.toArrow())
        return Tables(spark, str(tmp_path))

    return make_tables


@pytest.fixture
def scans(monkeypatch) -> list[tasks.Scan]:
    """Force one task per file and record scan statistics."""
    recorded_scans = []

    def record_scan(*args):
        scan, metrics = tasks.count_scan(*args)
        recorded_scans.append(scan)
        return scan, metrics

    monkeypatch.setattr(tasks, "SCAN_BYTES", 1024)
    monkeypatch.setattr(export, "count_scan", record_scan)
    return recorded_scans


@contextmanager
def executed(spark) -> Iterator[list[list[str]]]:
    """Capture the operators of each plan executed in the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    baseline_id = get_last_execution_id()
    yield plans
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        plans.append(
            [
                node.desc()
                for node in as_list(status_store.planGraph(execution_id).allNodes())
            ]
        )


def assert_manifest_matches_files(result, layout: layouts.Layout) -> None:
    row_counts, manifest_files = Counter(), set()
    for file in Path(result.folder, layout.name).glob("*/*/*/part-*.csv"):
        with file.open(newline="") as stream:
            if n_rows := len(list(csv.reader(stream))) - bool(layout.header):
                row_counts[str(file)] = n_rows
    for entry in result.manifest().collect():
        assert entry.n_rows == sum(row_counts[file] for file in entry.files)
        manifest_files.update(entry.files)
    assert (
        manifest_files == set(row_counts)
        and row_counts.total() == result.lines().count()
    )


@pytest.mark.parametrize(
    "labels", [("a/b=c", "5% +é", "a%2Fb=c"), ("x", None), ("x", "")]
)
def test_manifest_counts_rows_for_edge_case_labels(spark, catalog, tmp_path, labels):
    readings_df = readings(
        spark,
        [
            row | {"remark": label}
            for n, label in enumerate(labels, 1)
            for row in VALID_ROWS[:n]
        ],
    )
    result = export_readings(
        readings_df, catalog, [layouts.EXT], str(tmp_path), by=["remark"]
    )
    counts = dict(result.manifest().select("label", "n_rows").collect())
    assert counts == {label or "": n for n, label in enumerate(labels, 1)}
    assert_manifest_matches_files(result, layouts.EXT)


@pytest.mark.parametrize("nothing", ["false", "parameter_code = 'none'"])
def test_empty_catalog_exports_no_rows(tables_of, scans, tmp_path, nothing):
    tables = tables_of(VALID_ROWS)
    catalog = replace(
        tables.catalog(), pollutants=tables.read("pollutants").filter(nothing)
    )
    result = export_readings(
        tables.readings(Period.HOURLY), catalog, [layouts.EXT], f"{tmp_path}/out"
    )
    assert result.lines().isEmpty() and result.quarantined().isEmpty()
