"""Reference reader for the archive table, using Python's zipfile and csv modules to cross-check the Spark jobs."""

import csv
import io
import math
import re
import zipfile
from dataclasses import dataclass

import pyarrow.parquet as pq

from airshed.datasets import GROUP_TOKENS


@dataclass
class Archive:
    archive_id: int
    file_path: str
    period: str | None
    token: str | None
    year: int | None
    members: list[bytes] | None

    @property
    def group(self) -> str | None:
        return next(
            (group for group, token in GROUP_TOKENS.items() if token == self.token),
            None,
        )

    def lines(self) -> list[dict | None]:
        """Parse each data line into a dict keyed by column name, or None if its field count differs from the header's."""
        records = []
        for member in self.members:
            csv_rows = [
                next(csv.reader([line]))
                for line in re.split("\r?\n", member.decode("utf-8-sig"))
                if line
            ]
            for values in csv_rows[1:]:
                is_valid = len(values) == len(csv_rows[0])
                records.append(
                    {k: v or None for k, v in zip(csv_rows[0], values, strict=True)}
                    if is_valid
                    else None
                )
        return records

    def rows(self) -> list[dict]:
        value_column = (
            "Sample Measurement" if self.period == "hourly" else "Arithmetic Mean"
        )
        return [
            {
                "file_path": self.file_path,
                "archive_id": self.archive_id,
                "pollutant_group": self.group,
                "year": self.year,
                "state": record.get("State Code"),
                "county": record.get("County Code"),
                "site_id": _parse_site_id(record),
                "parameter_code": record.get("Parameter Code"),
                "poc": _parse_number(record.get("POC"), int),
                "latitude": _parse_number(record.get("Latitude")),
                "longitude": _parse_number(record.get("Longitude")),
                "parameter_name": record.get("Parameter Name"),
                "date_local": record.get("Date Local"),
                "time_local": record.get("Time Local"),
                "value": _parse_number(record.get(value_column)),
                "unit_label": record.get("Units of Measure"),
            }
            for record in self.lines()
            if record is not None
        ]

    def load_counts(self) -> tuple:
        rows = self.rows()
        site_ids = {row["site_id"] for row in rows} - {None}
        return (
            self.file_path,
            self.archive_id,
            len(rows),
            self.lines().count(None),
            len(site_ids),
        )


def read_archives(data_dir: str) -> list[Archive]:
    archives = []
    for row in (
        pq.read_table(f"{data_dir}/source_archives.parquet")
        .sort_by("archive_id")
        .to_pylist()
    ):
        match = re.fullmatch(
            r"(hourly|daily)_([A-Za-z0-9]+)_([0-9]{4})\.zip",
            row["file_path"].split("/")[-1],
        )
        name_parts = (
            (match[1], match[2], int(match[3])) if match else (None, None, None)
        )
        archives.append(
            Archive(
                row["archive_id"],
                row["file_path"],
                *name_parts,
                _read_csv_members(row["zip_bytes"]),
            )
        )
    return archives


def deduplicate_archives(data_dir: str, last: bool = False) -> list[Archive]:
    """Return the first (or last) readable archive for each path that matches the naming convention."""
    valid = [
        archive
        for archive in read_archives(data_dir)
        if archive.period and archive.members is not None
    ]
    return list(
        {
            archive.file_path: archive for archive in (valid if last else valid[::-1])
        }.values()
    )


def _read_csv_members(zip_bytes: bytes | None) -> list[bytes] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes or b"")) as archive:
            members = {name: archive.read(name) for name in archive.namelist()}
    except zipfile.BadZipFile:
        return None
    return [member for name, member in members.items() if name.endswith(".csv")]


def _parse_site_id(record: dict) -> str | None:
    state, county, site = (
        record.get(column) for column in ("State Code", "County Code", "Site Num")
    )
    return f"{state:0>2}{county:0>3}{site:0>4}" if state and county and site else None


def _parse_number(text: str | None, number_type: type = float) -> float | None:
    try:
        return (
            None if text is None or math.isnan(number_type(text)) else number_type(text)
        )
    except ValueError:
        return None
