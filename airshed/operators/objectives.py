"""Parse monitor objectives (the purpose of each monitor) from a pipe-delimited file of mixed record types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.codes import site_id
from airshed.operators.joins import join_skewed_lookup
from airshed.operators.readings import MONITOR

OBJECTIVE_RECORD = "ME"
# Header names of an objective record's fields, in default order.
DEFAULT_FIELDS = (
    "Type",
    "Action",
    "State Code",
    "County Code",
    "Site ID",
    "Parameter",
    "POC",
    "Monitor Objective",
)


def filter_record_type(
    lines: DataFrame, record_type: str, with_header: bool = False
) -> DataFrame:
    """Filter to lines of exactly one record type, optionally including its ``# `` header line."""
    text = F.col("line_text")
    is_record = text.startswith(f"{record_type}|")
    return lines.filter(
        is_record | text.startswith(f"# {record_type}|") if with_header else is_record
    )


def get_header_fields(lines: DataFrame) -> Sequence[str]:
    """Return the field names from the first objective header, or ``DEFAULT_FIELDS`` if it is missing or incomplete."""
    headers = filter_record_type(lines, f"# {OBJECTIVE_RECORD}").agg(
        F.min_by("line_text", "line_no")
    )
    field_names = (headers.first()[0] or "").split("|")[: len(DEFAULT_FIELDS)]
    return (
        field_names if set(field_names) >= set(DEFAULT_FIELDS[2:]) else DEFAULT_FIELDS
    )


def normalize_field_order(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Reorder the fields of objective records and headers from ``field_names`` order to the default order."""
    if tuple(field_names[2:]) == DEFAULT_FIELDS[2:]:
        return lines
    text = F.col("line_text")
    fields = F.split("line_text", r"\|")
    reordered = [
        fields[0],
        fields[1],
        *(fields[field_names.index(name)] for name in DEFAULT_FIELDS[2:]),
    ]
    rewritten = F.concat_ws(
        "|", *reordered, F.slice(fields, len(field_names) + 1, F.size(fields))
    )
    is_record = fields[0].isin(OBJECTIVE_RECORD, f"# {OBJECTIVE_RECORD}") & (
        F.size(fields) >= len(field_names)
    )
    return lines.withColumn("line_text", F.when(is_record, rewritten).otherwise(text))


def parse_objective_records(
    lines: DataFrame, field_names: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Parse every objective record. ``reason`` holds the validation error, or null for valid records."""
    fields = F.split("line_text", r"\|")
    columns = {name: F.get(fields, index) for index, name in enumerate(field_names)}
    poc = columns["POC"].try_cast("int")
    return filter_record_type(lines, OBJECTIVE_RECORD).select(
        "line_no",
        "line_text",
        site_id(
            columns["State Code"], columns["County Code"], columns["Site ID"]
        ).alias("site_id"),
        columns["Parameter"].alias("parameter_code"),
        poc.alias("poc"),
        F.nullif(columns["Monitor Objective"], F.lit("")).alias("monitor_objective"),
        F.when(F.size(fields) < len(field_names), "too_few_fields")
        .when(poc.isNull(), "bad_poc")
        .alias("reason"),
    )


def get_first_objectives(
    lines: DataFrame, field_names: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Deduplicate to the first valid record per monitor in file order, even if its objective is empty."""
    return (
        parse_objective_records(lines, field_names)
        .filter(F.col("reason").isNull())
        .groupBy(*MONITOR)
        .agg(
            F.min_by("monitor_objective", "line_no").alias("monitor_objective"),
            F.min("line_no").alias("line_no"),
            F.count("*").alias("n_records"),
        )
    )


def with_objective(df: DataFrame, objectives: DataFrame) -> DataFrame:
    """Add each monitor's ``monitor_objective`` (null if unmatched), preserving the row count."""
    return join_skewed_lookup(
        df, objectives.select(*MONITOR, "monitor_objective"), MONITOR, "left"
    )
