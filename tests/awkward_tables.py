"""Small test tables that cover edge cases. All data, including the corrupted files, is synthetic."""

import datetime
import math
import random
import zipfile
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession

from airshed.sources import us_defaults
from tests.rows import make_archive_rows, append_table_file, make_observation, make_zip

# ID format variants and reported positions for each site.
_SITES = (
    (("45-019-0003", "45-19-3"), ((-80.0, 32.5),)),
    (("45-019-0046",), ((-80.0, 32.5),)),
    (("45-015-0002",), ((-79.75, 33.0), (-79.5, 32.75), (-79.5, 32.7))),
    (("045-0019-12345",), ((-80.002, 32.5),)),
    (("7-003-0001", "07-3-1"), ((-80.004, 32.5005),)),
    (("37-119-0007",), ((-81.3, 34.1), (-281.3, 34.1))),
    (("XQ-é-1",), ((-78.9, 33.6), (-78.9, 133.6))),
    (("51-019-0009",), ((None, 31.0), (math.nan, 31.0))),
)
_EXTREME_POSITIONS = (
    (179.9995, 10.0),
    (-179.9995, 10.0),
    (0.0, 90.0),
    (77.0, 89.9999),
    (-0.25, -0.1),
    (180.0, -90.0),
)
# Cover a year boundary, both DST transitions, a leap day and the Unix epoch.
_FIRST_HOURS = (
    "2010-12-31 12",
    "2011-03-12 20",
    "2011-11-05 20",
    "2012-02-28 22",
    "1969-12-31 15",
)
_BAD_DATES = (
    None,
    "",
    "2011-02-29",
    "2011-1-01",
    " 2011-01-1",
    "+2011-1-01",
    "2011-01-01 ",
    "0000-00-00",
    "2011",
)
_BAD_TIMES = (None, "", "24:00", "1:00", "10:5 ", "10:60", "1:1:1", "10:00:00", "10:0Z")
_BAD_UNITS = (None, "", "PPB", "ppb ", "µg/m³")
_HEADER = "State Code,County Code,Site Num,Parameter Code,POC,Latitude,Longitude,Parameter Name,Date Local"
HOURLY_HEADER = f"{_HEADER},Time Local,Sample Measurement,Units of Measure"
DAILY_HEADER = f"{_HEADER},Arithmetic Mean,Units of Measure"


def write_edge_case_tables(spark: SparkSession, folder: Path) -> None:
    rng = random.Random(7)
    for name, rows in (
        ("hourly_obs", list(_generate_hourly_rows(rng))),
        ("daily_obs", list(_generate_daily_rows(rng))),
    ):
        rng.shuffle(rows)
        for part in range(3):
            append_table_file(folder, name, rows[part::3])
    catalog = us_defaults.catalog(spark)
    append_table_file(folder, "pollutants", catalog.pollutants.toArrow())
    append_table_file(folder, "unit_labels", catalog.units.toArrow())
    append_table_file(folder, "state_codes", us_defaults.states(spark).toArrow())
    append_table_file(
        folder, "adjacency_lines", us_defaults.adjacency_lines(spark).toArrow()
    )
    extra_lines = [
        ("strict", "SC,NC,ZZ,NC, GA,,SC"),
        ("extended", "ZZ,SC"),
        ("extended", "VA"),
        ("strict", ""),
    ]
    append_table_file(
        folder,
        "adjacency_lines",
        [(1000 + i, *line) for i, line in enumerate(extra_lines)],
    )
    append_table_file(folder, "monitor_lines", list(enumerate(_MONITOR_LINES))[::-1])
    append_table_file(
        folder,
        "export_requests",
        [(i, *request) for i, request in enumerate(_REQUESTS)],
    )
    append_table_file(
        folder, "source_archives", make_archive_rows(_build_archives())[::-1]
    )
    append_table_file(folder, "speciation_obs", [])
    append_table_file(folder, "model_output", list(_generate_model_output(rng)))


def _generate_model_output(rng: random.Random) -> Iterator[tuple]:
    for _ in range(9000):
        day = datetime.date(rng.choice((2010, 2011, 2012)), 1, 1) + datetime.timedelta(
            rng.randrange(58, 70)
        )
        cell = rng.choice((-164, -163, -160, -160, -159, -158)), rng.choice(
            (61, 65, 65, 66, 67, 68)
        )
        value = rng.choice(
            (
                None,
                math.nan,
                math.inf,
                -999.0,
                0.0,
                *(rng.uniform(0, 60) for _ in range(9)),
            )
        )
        yield rng.randrange(3), rng.choice(
            ("88101", "42401", "43218", "99999")
        ), day, *cell, value


def _generate_hourly_rows(rng: random.Random) -> Iterator[dict]:
    units = {
        "42401": ("ppb", "pphm", "ug/m3", "ppbC"),
        "44201": ("ppb",),
        "43218": ("ppbC", "ng/m3", "mg/m3"),
    }
    for site in _SITES:
        for first_hour in rng.sample(_FIRST_HOURS, 3):
            for code, labels in (units | {"88101": ("ug/m3", "ppm")}).items():
                for poc in range(rng.choice((1, 1, 2)), rng.choice((3, 3, 4))):
                    unit = rng.choice(labels)
                    is_stuck = rng.random() < 0.15
                    for hour in range(40):
                        minutes = 60 * hour + (30 if rng.random() < 0.03 else 0)
                        start = datetime.datetime.fromisoformat(
                            first_hour
                        ) + datetime.timedelta(minutes=minutes)
                        value = (
                            5.0 if is_stuck else round(rng.lognormvariate(4, 0.4), 1)
                        )
                        yield from _generate_readings(
                            rng,
                            site,
                            start,
                            value,
                            parameter_code=code,
                            poc=poc,
                            unit_label=unit,
                        )
    for zero in (0.0, -0.0):
        yield make_observation("2011-06-01 00:00", zero)


def _generate_daily_rows(rng: random.Random) -> Iterator[dict]:
    for site in _SITES:
        for year in rng.sample((2009, 2010, 2011, 2012), 3):
            for day in range(58, 74):
                start = datetime.datetime(year, 1, 1) + datetime.timedelta(day)
                for code in (
                    "88101",
                    "88502",
                    "88501",
                    "88403",
                    "88305",
                    "88307",
                    "42401",
                    "43218",
                ):
                    value = rng.choice(
                        (
                            35.0,
                            *(round(rng.lognormvariate(3, 0.5), 1) for _ in range(9)),
                        )
                    )
                    unit = "ng/m3" if code == "43218" else "ug/m3"
                    yield from _generate_readings(
                        rng, site, start, value, parameter_code=code, unit_label=unit
                    )
    for i, (longitude, latitude) in enumerate(_EXTREME_POSITIONS):
        position = {"longitude": longitude, "latitude": latitude}
        yield make_observation(
            site=f"02-1-{i}", parameter_code="81102", unit_label="ug/m3", **position
        )
    yield make_observation(parameter_code="99999", parameter_name="Alone ")


def _generate_readings(
    rng: random.Random, site: tuple, start: datetime.datetime, value: float, **overrides
) -> Iterator[dict]:
    """Yield zero to three rows for one start time, randomly injecting invalid values."""
    id_variants, positions = site
    for _ in range(rng.choices((0, 1, 2, 3), (8, 84, 6, 2))[0]):
        longitude, latitude = rng.choice(positions)
        received_at = start.replace(hour=0, minute=0) + datetime.timedelta(
            hours=rng.choice((30, 30, 48, 49, 4000))
        )
        measurement = rng.choices(
            (value, value + 1, None, math.nan, -value, 80 * value), (86, 8, 2, 2, 1, 1)
        )[0]
        row = make_observation(
            f"{start:%Y-%m-%d %H:%M}",
            measurement,
            rng.choice(id_variants),
            received_at=received_at,
            **overrides,
        )
        row |= {
            "longitude": longitude,
            "latitude": latitude,
            "parameter_name": rng.choice(("Gas", "gas ", None)),
        }
        if rng.random() < 0.04:
            invalid_values = {
                "date_local": _BAD_DATES,
                "time_local": _BAD_TIMES,
                "unit_label": _BAD_UNITS,
            }
            column, choices = rng.choice(
                [*invalid_values.items(), ("latitude", (None, math.nan))]
            )
            row[column] = rng.choice(choices)
        yield row


_MONITOR_LINES = (
    "# ME|Action|State|County|Site|Parameter|POC|Objective",
    "",
    "ME|I|45|019|0003|42401|1",
    'ME|I|45|19|3|42401|01| NEAR "A", B |more|fields',
    "ME|I|45|019|0003|42401|1|TOO LATE",
    "ME|I|45|019|0003|42401|2|",
    "ME|I|45|019|0003|42401|2|HIDDEN BY THE EMPTY ONE",
    "ME|I|45|019|0003|44201|2|#C:\\DIR\\",
    "ME|I|45|019|0003|44201|x|BAD POC",
    "ME|I|45|019|0003|44201||NO POC",
    "ME|I|45|019|0003|44201|1.0|DECIMAL POC",
    "MEX|I|45|019|0046|42401|2|OTHER TYPE",
    " ME|I|45|019|0046|42401|2|INDENTED",
    "ME|I|45|015|0002|43218|2| ",
    "ME|I|XQ|é|1|88101|1|RURAL",
    "ME|I|07|003|0001|88101|1|RURAL",
    "ME|I|99|999|9999|88101|1|NEVER REPORTED",
    "ME|",
)

_REQUESTS = (
    ("hourly", [2011, None, 2011], ["045", "7"], None, "42401", 'S,"O"2 ', "ppm"),
    ("hourly", [1969, 1970, 2012], None, ["19", "3"], "43218", "", "ug/m3"),
    ("daily", [2010, 2011], None, None, "42401", "two\nlines", "ppb"),
    ("daily", [2011], None, None, "88101", "PM", "ppb"),
    ("daily", [], None, None, "88101", "PM", "ug/m3"),
    ("daily", [2011], [], None, "88101", "PM", "ug/m3"),
    ("daily", [2011], ["0"], None, "88101", "PM", "ug/m3"),
    ("daily", [2011], ["45\n"], None, "88101", "PM", "ug/m3"),
    ("daily", [2011], None, ["٣"], "88101", "PM", "ug/m3"),
    ("daily", [2011], ["45", None], None, "88101", "PM", "ug/m3"),
    ("daily", [2011], None, None, "99999", None, "ppt"),
    ("daily", [2011], None, None, "88101", None, "ppt"),
    ("daily", [2011], None, None, "88101", "PM", "PPB"),
    ("daily", None, None, None, None, None, None),
    (None, None, None, None, None, None, None),
)


def _build_archives() -> list[tuple[str, bytes | None]]:
    row_template = "45,19,3,42401,1,32.5,-80.0,Sulfur dioxide,2011-03-13,02:00,{},ppb"
    hourly_csv = "\n".join(
        [
            HOURLY_HEADER,
            *map(row_template.format, ("1.5", "1.5", "", "NaN", "n/a", "7f", "-1e-3")),
        ]
    )
    malformed_csv = "\r\n".join(
        [
            '\ufeff"Units of Measure",Remark,"Sample Measurement",Site Num,County Code,State Code,Parameter Code,'
            "Parameter Name,Date Local,Time Local,Longitude,Latitude",
            '"ppm","a, ""b""","0.002","46","019","45","42401","1,3 ""µ""","2011-03-13","02:00","-80","32.5"',
            "",
            'ppb,"",4,,019,45,"",  spaced ,2011-02-30,"",,',
            "ppb,too,few",
            "ppb,,4,3,019,45,42401,Gas,2011-01-01,00:00,-80,32.5,too many",
            'ppb,"never closed,4,3,019,45,42401,Gas,2011-01-01,00:00,-80,32.5',
            "furlongs,,4,2,15,045,42401,Gas,2011-01-01,00:00,-80,32.5",
            "ppb,,4,2,15,045,42401,Gas,2012-01-01,00:00,-79,",
            "ppb,,4,2,15,045,42401,Gas,2012-01-01,00:00,-79,33",
            "",
        ]
    )
    daily_csv = (
        f"{DAILY_HEADER}\n7,3,1,88101,x,32.5,-80,Particles,2012-02-29,10,ug/m3\n"
    )
    full_zip = make_zip(
        {
            "a.csv": hourly_csv,
            "more/": "",
            "more/a.csv": malformed_csv,
            "csv_notes.txt": "a,b\n",
            "empty.csv": "",
        }
    )
    revised_zip = make_zip({"a.csv": f"{HOURLY_HEADER}\n{row_template.format(9)}\n"})
    bad_checksum_zip = make_zip(
        {"a.csv": hourly_csv, "note.txt": "intact"}, zipfile.ZIP_STORED
    ).replace(b"intact", b"broken")
    return [
        ("north/hourly_42401_2011.zip", full_zip[:-30]),
        ("north/hourly_42401_2011.zip", full_zip),
        ("south/hourly_42401_2011.zip", revised_zip),
        ("../_up/hourly_42401_2011.zip", revised_zip),
        ("hourly_NONOxNOy_2010.zip", make_zip({"only_header.csv": HOURLY_HEADER})),
        ("north/daily_88101_2012.zip", make_zip({"d.csv": daily_csv})),
        (
            "north/daily_HAPS_2011.zip",
            make_zip({"d.csv": daily_csv, "d.CSV": daily_csv}),
        ),
        ("north/daily_SPEC_2010.zip", make_zip({"d.csv": daily_csv})),
        ("a b/c/hourly_MISC_2011.zip", revised_zip),
        ("north/hourly_42401_2011.zip", revised_zip),
        ("north/hourly_42401_2011.zip", bad_checksum_zip),
        ("south/hourly_42401_2011.zip", make_zip({"readme.txt": "withdrawn"})),
        ("east/hourly_42401_2011.zip", None),
        ("east/hourly_44201_2011.zip", b"not a zip"),
        ("east/hourly_44201_2011.zip", revised_zip),
        ("east/hourly_42401_2011.zip.tmp", full_zip),
        ("east/Hourly_42401_2011.zip", full_zip),
        ("east/hourly_42401_11.zip", full_zip),
    ]
