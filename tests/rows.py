"""Helpers for building small test inputs. All readings and locations in the tests are synthetic."""

import datetime
import io
import zipfile
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.operators.readings import to_readings
from airshed.sources.schemas import TABLE_SCHEMAS


def make_observation(
    start: str = "2011-01-01 00:00",
    value: float | None = 1.0,
    site: str = "45-019-0003",
    **overrides,
):
    """Build an hourly or daily observation row, defaulting to SO2 in ppb. Use ``overrides`` to set any column."""
    date, _, time = start.partition(" ")
    state, county, site_num = site.split("-")
    return {
        "state_code": state,
        "county_code": county,
        "site_num": site_num,
        "parameter_code": "42401",
        "poc": 1,
        "latitude": 32.5,
        "longitude": -80.0,
        "date_local": date,
        "time_local": time,
        "sample_measurement": value,
        "arithmetic_mean": value,
        "unit_label": "ppb",
        "received_at": datetime.datetime(2011, 1, 1, 12),
    } | overrides


def make_arrow_table(rows: Iterable[Mapping | tuple], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema_ddl: str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema_ddl), StructType.fromDDL(schema_ddl)
    )


def readings(
    spark: SparkSession, rows: Iterable[Mapping], period: str = "hourly"
) -> DataFrame:
    return to_readings(make_df(spark, rows, TABLE_SCHEMAS[f"{period}_obs"]), period)


def append_table_file(
    folder: Path, table_name: str, rows: Iterable[Mapping | tuple] | pa.Table
) -> None:
    """Append a Parquet part file to the table ``table_name`` under ``folder``."""
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(rows, TABLE_SCHEMAS[table_name])
    )
    path = folder / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path / f"part-{len(list(path.iterdir()))}.parquet")


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_archive_rows(
    files: Iterable[tuple[str, bytes | None]], first_id: int = 1
) -> list[tuple]:
    """Build archive table rows with sequential IDs, treating input order as fetch order."""
    fetched_at = datetime.datetime(2013, 1, 1)
    return [
        (archive_id, path, fetched_at, content)
        for archive_id, (path, content) in enumerate(files, first_id)
    ]
