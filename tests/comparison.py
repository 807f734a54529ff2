"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

import contextlib
import io
import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.plain_sql import with_common_views
from airshed.sources.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_sql(data_dir: str | Path, query: str) -> list[tuple]:
    """Run a DuckDB query against the common views and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_common_views(query)).fetchall()


def haversine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return pairwise great-circle distances in kilometres between the positions in ``a`` and ``b``."""
    (lon_a, lat_a), (lon_b, lat_b) = (
        np.radians(a).T[:, :, None],
        np.radians(b).T[:, None, :],
    )
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(np.minimum(np.sin((lat_a - lat_b) / 2) ** 2 + lon_term, 1)))
    )


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_rows, expected_rows = (
        sorted(
            map(tuple, collect_tuples(rows) if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, other in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"got {row}, expected {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan with expression IDs removed."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", stdout.getvalue())


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float columns first, so floating-point error can't reorder otherwise distinct rows."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        f"{value * (1 + 1.37e-7) + 1.37e-9:.6e}"
        for value in row
        if isinstance(value, float)
    ]
    return exact_values, rounded_floats


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, int | float):
        return (
            math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(value)
            and math.isnan(other)
        )
    return value == other
