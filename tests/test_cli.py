"""End-to-end CLI tests using files on disk."""

import re
from pathlib import Path

import pytest

from airshed.cli import main
from airshed.sources.tables import Tables
from tests.comparison import assert_same_rows
from tests.rows import make_zip
from tests.test_export_files import (
    EXPECTED,
    HOURLY,
    MONITOR_METADATA,
    read_part_files,
    parse_csv,
)


@pytest.fixture
def airshed(spark, capsys):
    def run_cli(command: str) -> str:
        main(command.split())
        return capsys.readouterr().out.strip()

    return run_cli


@pytest.fixture
def archives(tmp_path) -> Path:
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives/hourly_42401_2011.zip").write_bytes(
        make_zip({"a.csv": HOURLY.replace("2012-01-01", "never")})
    )
    (tmp_path / "archives/hourly_44201_2011.zip").write_bytes(
        b"made-up content that is no zip"
    )
    return tmp_path / "archives"


def test_export_from_archives_with_zipped_metadata(airshed, archives, tmp_path):
    (tmp_path / "monitors.zip").write_bytes(
        make_zip({"monitors.txt": MONITOR_METADATA})
    )
    export_dir = airshed(
        f"export --archives {archives} --out {tmp_path}/out --period hourly --groups so2 --years 2011"
        f" --pollutants 42401=SO2 --around 45 --neighbors strict --layouts amet_values ext_objective"
        f" --monitors {tmp_path}/monitors.zip"
    )
    for layout, has_header in (("amet_values", False), ("ext_objective", True)):
        partition_dir = Path(
            export_dir, layout, "period=hourly/pollutant=SO2/year=2011"
        )
        assert read_part_files(partition_dir, has_header) == parse_csv(EXPECTED[layout])


def test_extract_then_export_from_csv(airshed, archives, tmp_path):
    csv_dir = airshed(f"extract --archives {archives} --out {tmp_path}/unpacked")
    assert [path.name for path in Path(csv_dir).rglob("*.csv")] == [
        "hourly_SO2_42401_2011.csv"
    ]
    export_dir = airshed(
        f"export --csv {csv_dir} --out {tmp_path}/out --period hourly --pollutants 42401=SO2 --states 45 --layouts stok"
    )
    assert read_part_files(
        Path(export_dir, "stok/period=hourly/pollutant=SO2/year=2011"), False
    ) == parse_csv(EXPECTED["stok"])


def test_ingest_then_run_job_on_ingested_tables(spark, airshed, archives, tmp_path):
    stdout_lines = airshed(
        f"ingest --archives {archives} --out {tmp_path}/store --tables {tmp_path}/tables"
    ).splitlines()
    assert stdout_lines[3].replace(" ", "") == "|1|14|0|"
    report_dir = airshed(
        f"run unknown_units --data {stdout_lines[-1]} --out {tmp_path}/report"
    )
    assert_same_rows(
        spark.read.parquet(report_dir), [("hourly", "44201", "Furlongs", 1, 1)]
    )


def test_custom_state_and_neighbor_files_and_output_listing(
    spark, airshed, archives, tmp_path, capsys
):
    (tmp_path / "states.csv").write_text("AA,01,ALPHA\nBB,02,BETA\nCC,45,GAMMA\n")
    (tmp_path / "near.txt").write_text("BB,CC\nBB,AA\n")
    lookup_args = f"--state-file {tmp_path}/states.csv --neighbor-files extended={tmp_path}/near.txt"
    export_command = f"export --archives {archives} --out {tmp_path}/out --period hourly --years 2011 --layouts stok {lookup_args}"
    main(f"{export_command} --around 2 --pollutants 42401=SO2 44201=O3".split())
    assert "No readings for stok of O3 in 2011" in capsys.readouterr().err
    assert (
        airshed(f"outputs --out {tmp_path}/out")
        == "hourly/O3_2011.csv\t0\nhourly/SO2_2011.csv\t1"
    )
    assert (
        Path(airshed(f"outputs --out {tmp_path}/out hourly/SO2_2011.csv"))
        .read_text()
        .startswith("010190001,")
    )

    ingest_command = f"ingest --archives {archives} --out {tmp_path}/out/store --tables {tmp_path}/tables {lookup_args}"
    members_df = (
        Tables(spark, airshed(ingest_command).splitlines()[-1])
        .neighborhoods(["extended"])
        .filter("abbr = 'BB'")
    )
    assert_same_rows(members_df.select("member_name"), [("BETA",), ("ALPHA",)])


def test_run_writes_report(spark, airshed, awkward_dir, tmp_path):
    assert "distinct_sites" in airshed("jobs")
    report_dir = airshed(f"run distinct_sites --data {awkward_dir} --out {tmp_path}")
    assert_same_rows(
        spark.read.parquet(report_dir).groupBy("in_hourly").count(),
        [(True, 8), (False, 6)],
    )


@pytest.mark.parametrize(
    "command",
    [
        "run nothing --data x",
        "export --csv x --out y --period daily --pollutants 42401=SO2 --states SC",
    ],
)
def test_invalid_arguments_exit_with_usage_error(airshed, command):
    with pytest.raises(SystemExit, match="2"):
        airshed(command)
