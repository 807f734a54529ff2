"""Readers for observation CSV files that resolve columns from each file's header.

Spark's CSV reader applies a declared schema by position, so it would need one scan per column order. Here each
line carries its file's column indices, so a single scan can read files with different layouts.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.datasets import select_datasets, tag_csv_files
from airshed.functions.codes import site_id
from airshed.functions.csv_text import field_number, field_text, split_fields
from airshed.operators.joins import join_skewed_lookup
from airshed.scratch import materialize
from airshed.sources.text_files import read_lines

WRONG_FIELD_COUNT = "wrong_field_count"

# The declared schema, as (column name, data type, CSV header name). Other columns are ignored.
FIELDS = (
    ("state_code", "string", "State Code"),
    ("county_code", "string", "County Code"),
    ("site_num", "string", "Site Num"),
    ("parameter_code", "string", "Parameter Code"),
    ("poc", "int", "POC"),
    ("latitude", "double", "Latitude"),
    ("longitude", "double", "Longitude"),
    ("parameter_name", "string", "Parameter Name"),
    ("date_local", "string", "Date Local"),
    ("time_local", "string", "Time Local"),
    ("sample_measurement", "double", "Sample Measurement"),
    ("arithmetic_mean", "double", "Arithmetic Mean"),
    ("unit_label", "string", "Units of Measure"),
)
_FIELD_PARSERS = {
    "string": field_text,
    "double": field_number,
    "int": lambda field: field.try_cast("int"),
}


def with_column_indices(df: DataFrame) -> DataFrame:
    """Replace the header (``first_line``) with ``n_fields`` and the declared columns' indices (``places``)."""
    with_headers = df.withColumn("titles", split_fields(F.col("first_line")))
    indices_sql = ", ".join(
        f"int(array_position(titles, '{header}')) - 1 AS {name}"
        for name, _, header in FIELDS
    )
    with_indices = with_headers.selectExpr(
        "*", "size(titles) AS n_fields", f"struct({indices_sql}) AS places"
    )
    return with_indices.drop("first_line", "titles")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines using their column indices, adding the declared columns, ``site_id`` and ``fits_header``.

    Missing columns, empty fields and unparseable numbers become null. ``fits_header`` is true when a line has the
    same field count as its header; otherwise the parsed values are invalid.
    """
    # The explode blocks predicate pushdown. A filter pushed below a plain projection would split each line again.
    fields_expr = F.explode(F.array(split_fields(F.col("line_text"))))
    parsed = lines.withColumn("fields", fields_expr).withColumns(_declared_columns())
    site_id_expr = site_id(F.col("state_code"), F.col("county_code"), F.col("site_num"))
    return parsed.withColumn("site_id", site_id_expr).drop(
        "fields", "n_fields", "places"
    )


def read_csv_lines(
    spark: SparkSession, paths: str | Sequence[str], glob: str = "*.csv"
) -> DataFrame:
    """Read and parse every data line of the CSV files at or under ``paths``, adding file name metadata."""
    lines = read_lines(spark, paths, glob)
    headers = (
        lines.filter("line_no.block_start = 0")
        .groupBy("file_path")
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by("line_text", "line_no").alias("first_line"),
        )
    )
    file_metadata = materialize(
        tag_csv_files(with_column_indices(headers)), "csv-headers"
    )
    data_lines = join_skewed_lookup(lines, file_metadata, ["file_path"]).filter(
        "line_no != header_no"
    )
    return parse_lines(data_lines.drop("header_no"))


def read_observations(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read observations from CSV files of any name, dropping lines whose field count differs from the header's."""
    return (
        read_csv_lines(spark, paths)
        .filter("fits_header")
        .drop("fits_header", "line_no", "line_text")
    )


def summarize_datasets(observations: DataFrame) -> DataFrame:
    """Count rows, values and sites per conventionally named dataset and parameter, across all folders."""
    measurement = F.expr(
        "IF(time_average = 'hourly', sample_measurement, arithmetic_mean)"
    )
    return (
        select_datasets(observations)
        .groupBy("time_average", "file_token", "year", "parameter_code")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(measurement).alias("n_values"),
            F.count_distinct("site_id").alias("n_sites"),
        )
    )


@cache
def _declared_columns() -> dict[str, Column]:
    columns = {"fits_header": F.size("fields") == F.col("n_fields")}
    return columns | {
        name: _FIELD_PARSERS[dtype](F.expr(f"get(fields, places.{name})"))
        for name, dtype, _ in FIELDS
    }
