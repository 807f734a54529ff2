"""Readers for plain text files: monitor metadata, adjacency lists and state codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.large_groups import number_rows
from airshed.sources.schemas import STATE_CODES_SCHEMA


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], glob: str = "*"
) -> DataFrame:
    """Read the non-blank lines of the files at or under ``paths``, letting Spark choose the input splits.

    ``line_no`` is a struct that sorts in file order rather than a sequential number, which avoids a shuffle.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw_lines = spark.read.text(
        paths, lineSep="\n", pathGlobFilter=glob, recursiveFileLookup=True
    )
    sort_key = F.struct(
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    text = F.rtrim("value", F.lit("\r"))
    lines = raw_lines.select(
        "_metadata.file_path", sort_key.alias("line_no"), text.alias("line_text")
    )
    return lines.filter("line_text != ''")


def renumber_lines(lines: DataFrame, *order_by: str) -> DataFrame:
    """Renumber ``line_no`` sequentially from 1, sorting by ``order_by`` and then by the existing ``line_no``."""
    numbered = number_rows(
        lines.withColumn("all", F.lit(0)), ["all"], [*order_by, "line_no"]
    )
    return numbered.withColumn("line_no", F.col("row_no")).select(lines.columns)


def read_states(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless CSV file of state abbreviations, FIPS codes and names."""
    return spark.read.csv(path, STATE_CODES_SCHEMA)


def read_adjacency(spark: SparkSession, path: str, graph_name: str) -> DataFrame:
    """Read an adjacency list file in which each line lists a state followed by its neighbours."""
    return read_lines(spark, path).select(
        "line_no", F.lit(graph_name).alias("graph_name"), "line_text"
    )
