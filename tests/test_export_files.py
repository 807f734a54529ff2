"""Tests comparing exported files with hand-computed expected output."""

import csv
from pathlib import Path

import pytest

from airshed.operators import layouts
from airshed.operators.objectives import get_first_objectives
from airshed.plain_sql import with_common_views
from airshed.plans.exports import export
from airshed.plans.exports.requests import run_requests
from airshed.plans.exports.selected import (
    ExportSettings,
    export_archives,
    export_observations,
)
from airshed.sources.csv_observations import read_observations
from airshed.sources.tables import Tables
from airshed.sources.text_files import read_lines
from tests.awkward_tables import DAILY_HEADER, HOURLY_HEADER
from tests.comparison import assert_matches_sql, assert_same_rows

# Synthetic readings and metadata.
HOURLY = f"""{HOURLY_HEADER}
45,019,0003,42401,1,32.5,-80.0,Sulfur dioxide,2011-01-01,00:00,2.0,Parts per billion
45,19,3,42401,2,32.5,-80.0,Sulfur dioxide,2011-01-01,00:00,0.004,Parts per million
45,019,0046,42401,1,32.5,-80.0,Sulfur dioxide,2011-01-01,00:00,9.0,Parts per billion
45,019,0003,42401,1,32.5,-80.0,Sulfur dioxide,2011-03-13,02:00,1.0,Parts per billion
45,019,0003,42401,2,32.5,-80.0,Sulfur dioxide,2011-03-13,02:00,,Parts per billion
45,015,0002,42401,1,33.0,-79.75,Sulfur dioxide,2011-12-31,23:00,10.0,Parts per billion
45,015,0002,42401,2,32.75,-79.5,Sulfur dioxide,2011-12-31,23:00,20.0,Parts per billion
45,015,0007,42401,1,,,Sulfur dioxide,2011-01-01,00:00,5.0,Parts per billion
01,019,0001,42401,1,34.25,-85.5,Sulfur dioxide,2011-01-01,00:00,-0.5,Parts per billion
45,019,0003,42401,1,32.5,-80.0,Sulfur dioxide,2012-01-01,00:00,7.0,Parts per billion
45,019,0003,42401,1,32.5,-80.0,Sulfur dioxide,2011-01-01,24:00,7.0,Parts per billion
45,019,0003,88101,1,32.5,-80.0,Fine particles,2011-01-01,00:00,8.5,Micrograms/cubic meter (LC)
45,019,0003,43218,1,32.5,-80.0,"1,3-Butadiene",2011-01-01,00:00,500.0,Nanograms/cubic meter (25 C)
45,019,0003,44201,1,32.5,-80.0,Ozone,2011-01-01,00:00,1.0,Furlongs
"""
DAILY = f"""{DAILY_HEADER}
45,019,0003,43218,1,32.5,-80.0,Butadiene,2012-02-29,10.0,Micrograms/cubic meter (LC)
45,019,0003,43218,2,32.5,-80.0,Butadiene,2012-02-29,13000,Nanograms/cubic meter (25 C)
45,019,0003,43218,1,32.5,-80.0,Butadiene,2012-03-01,,Micrograms/cubic meter (LC)
"""
MONITOR_METADATA = """# ME|Action|State Code|County Code|Site ID|Parameter|POC|Monitor Objective
XX|I|45|019|0003
ME|I|45|019|0003|42401|1|POPULATION EXPOSURE
ME|I|45|019|0003|42401|1|HIGHEST CONCENTRATION
ME|I|45|019|0003|44201|2|OTHER
MEX|I|45|019|0046|42401|1|WRONG RECORD TYPE
ME|I|45|015|0002|42401|2|SOURCE, ORIENTED
"""

EXPECTED = {
    "amet_values": """
        -80.0,32.5,01/01/2011 00:00,01/01/2011 00:59,SO2,ug/m3,14.3,NA
        -80.0,32.5,03/13/2011 02:00,03/13/2011 02:59,SO2,ug/m3,2.86,NA
        -79.75,33.0,12/31/2011 23:00,12/31/2011 23:59,SO2,ug/m3,28.6,NA
        -79.5,32.75,12/31/2011 23:00,12/31/2011 23:59,SO2,ug/m3,57.2,NA""",
    "amet_locations": """
        450150002,-79.75,33.0
        450150002,-79.5,32.75
        450150007,,
        450190003,-80.0,32.5
        450190046,-80.0,32.5""",
    "ext": """
        site_id,dateon,dateoff,SO2
        450150002,2011-12-31 23:00:00,2011-12-31 23:59:00,42.9
        450150007,2011-01-01 00:00:00,2011-01-01 00:59:00,14.3
        450190003,2011-01-01 00:00:00,2011-01-01 00:59:00,8.58
        450190003,2011-03-13 02:00:00,2011-03-13 02:59:00,2.86
        450190046,2011-01-01 00:00:00,2011-01-01 00:59:00,25.74""",
    "ext_objective": """
        site_id,Longitude,Latitude,dateon,Monitor Objective,SO2
        450150002,-79.5,32.75,2011-12-31 23:00:00,"SOURCE, ORIENTED",57.2
        450190003,-80.0,32.5,2011-01-01 00:00:00,POPULATION EXPOSURE,5.72
        450190003,-80.0,32.5,2011-03-13 02:00:00,POPULATION EXPOSURE,2.86""",
    "ext_instrument": """
        site_id,Longitude,Latitude,dateon,POC,SO2
        450150002,-79.75,33.0,2011-12-31 23:00:00,1,28.6
        450150002,-79.5,32.75,2011-12-31 23:00:00,2,57.2
        450190003,-80.0,32.5,2011-01-01 00:00:00,1,5.72
        450190003,-80.0,32.5,2011-01-01 00:00:00,2,11.44
        450190003,-80.0,32.5,2011-03-13 02:00:00,1,2.86
        450190003,-80.0,32.5,2011-03-13 02:00:00,2,
        450190046,-80.0,32.5,2011-01-01 00:00:00,1,25.74""",
    "stok": """
        450150002,-79.5,32.75,2011,12,31,23,42.9
        450190003,-80.0,32.5,2011,1,1,0,8.58
        450190003,-80.0,32.5,2011,3,13,2,2.86
        450190046,-80.0,32.5,2011,1,1,0,25.74""",
}


def parse_csv(text: str) -> list[list[str]]:
    """Parse CSV text into rows of fields, rounding decimals to remove floating-point noise."""
    rows = csv.reader(line.strip() for line in text.strip().splitlines())
    return [
        [str(round(float(field), 9)) if "." in field else field for field in row]
        for row in rows
    ]


def read_part_files(folder: Path, has_header: bool) -> list[list[str]]:
    """Concatenate an output's part files in name order. Any header must match across files and is included once."""
    parts = [parse_csv(path.read_text()) for path in sorted(folder.glob("part-*.csv"))]
    header = parts[0][:has_header]
    assert all(part[:has_header] == header for part in parts)
    return header + [row for part in parts for row in part[has_header:]]


def observations(spark, folder: Path, text: str):
    (folder / "input.csv").write_text(text)
    return read_observations(spark, str(folder / "input.csv"))


@pytest.fixture(scope="module")
def hourly(spark, tmp_path_factory):
    return observations(spark, tmp_path_factory.mktemp("hourly"), HOURLY)


@pytest.fixture(scope="module")
def so2_export(spark, hourly, catalog, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("export")
    (output_dir / "monitors.txt").write_text(MONITOR_METADATA)
    objectives_df = get_first_objectives(
        read_lines(spark, str(output_dir / "monitors.txt"))
    )
    settings = ExportSettings(
        {"42401": "SO2"},
        years=[2011],
        states=[45],
        counties=["019", 15],
        layouts=list(layouts.LAYOUTS.values()),
    )
    return export_observations(
        hourly, catalog, settings, str(output_dir), objectives_df
    )


@pytest.mark.parametrize("layout", layouts.LAYOUTS.values(), ids=layouts.LAYOUTS)
def test_hourly_layouts(so2_export, layout):
    partition_dir = Path(
        so2_export.folder, layout.name, "period=hourly/pollutant=SO2/year=2011"
    )
    assert read_part_files(partition_dir, bool(layout.header)) == parse_csv(
        EXPECTED[layout.name]
    )
    assert [path.name for path in partition_dir.parent.iterdir()] == ["year=2011"]


def test_only_selected_rows_are_quarantined(so2_export):
    assert_same_rows(
        so2_export.quarantined().select("time_local", "reason"),
        [("24:00", "invalid_time")],
    )


@pytest.mark.parametrize(
    ("legacy", "end", "mean"), [(False, "23:59", 11.5), (True, "00:59", 6505.0)]
)
def test_daily_export_with_and_without_legacy_bugs(
    spark, catalog, tmp_path, legacy, end, mean
):
    settings = ExportSettings(
        {"43218": "1,3-B"}, "daily", layouts=[layouts.AMET_VALUES], legacy=legacy
    )
    result = export_observations(
        observations(spark, tmp_path, DAILY), catalog, settings, str(tmp_path)
    )
    (partition_dir,) = Path(result.folder).glob("amet_values/period=daily/*/year=2012")
    assert read_part_files(partition_dir, has_header=False) == parse_csv(f"""
        -80.0,32.5,02/29/2012 00:00,02/29/2012 {end},"1,3-B",ug/m3,{mean},NA
        -80.0,32.5,03/01/2012 00:00,03/01/2012 {end},"1,3-B",ug/m3,,NA""")


def test_unconvertible_rows_are_quarantined_or_raise_in_strict_mode(
    hourly, catalog, tmp_path
):
    options = {
        "labels": {"88101": "PM25", "44201": "O3"},
        "unit": "ppb",
        "layouts": [layouts.EXT],
    }
    result = export_observations(
        hourly, catalog, ExportSettings(**options), str(tmp_path)
    )
    assert result.lines().isEmpty()
    reasons_df = result.quarantined().select("pollutant", "reason")
    assert_same_rows(reasons_df, [("PM25", "missing_factor"), ("O3", "unknown_unit")])
    with pytest.raises(ValueError, match="missing_factor|unknown_unit"):
        export_observations(
            hourly, catalog, ExportSettings(**options, strict=True), str(tmp_path)
        )


def test_export_replaces_previous_run_only_on_success(
    spark, hourly, catalog, tmp_path, monkeypatch
):
    def run_export():
        return export_observations(
            hourly, catalog, ExportSettings({"42401": "SO2"}), str(tmp_path)
        )

    def write_then_fail(*args):
        original_write_csv(*args)
        raise InterruptedError

    original_write_csv = export.write_csv
    first_run = run_export()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(export, "write_csv", write_then_fail)
        run_export()
    assert export.get_latest_export_dir(spark, f"{tmp_path}/hourly") == first_run.folder
    second_run = run_export()
    assert (
        export.get_latest_export_dir(spark, f"{tmp_path}/hourly")
        == second_run.folder
        != first_run.folder
    )
    assert_same_rows(second_run.lines(), first_run.lines())


def test_invalid_requests_are_quarantined_and_valid_requests_run(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    result = run_requests(
        tables.read("export_requests"),
        tables.all_readings(),
        tables.catalog(),
        str(tmp_path),
    )
    assert_same_rows(
        result.quarantined("requests").select("request_id"),
        [(request_id,) for request_id in range(7, 15)],
    )
    particulate_errors_sql = with_common_views(
        """
        SELECT IF(dateon IS NULL, 'invalid_time', IF(basis IS NULL, 'unknown_unit', 'missing_factor')) AS reason
        FROM factored WHERE time_average = 'daily' AND parameter_code = '88101' AND coalesce(year, 2011) = 2011"""
    )
    assert_matches_sql(
        result.quarantined().filter("request_id = 3").select("reason"),
        particulate_errors_sql,
        awkward_dir,
    )
    year_dirs = Path(result.folder).glob("amet_values/period=daily/request_id=2/*")
    assert sorted(year_dir.name for year_dir in year_dirs) == ["year=2010", "year=2011"]


@pytest.mark.parametrize(
    "wrong",
    [
        {"labels": {}},
        {"labels": {"43505": "ACROLEIN", "43509": "ACROLEIN"}},
        {"period": "weekly"},
        {"groups": ["SO3"]},
        {"states": ["SC"]},
        {"states": "45"},
        {"counties": ["0019"]},
        {"unit": "ppt"},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        ExportSettings(**{"labels": {"42401": "SO2"}} | wrong)


def test_unknown_parameter_is_rejected_before_reading_archives(catalog, tmp_path):
    with pytest.raises(ValueError, match="12345"):
        export_archives(None, catalog, ExportSettings({"12345": "X"}), str(tmp_path))
