"""Source file naming convention: one ``<period>_<token>_<year>.zip`` archive per pollutant group and year."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.values import any_of, map_lookup
from airshed.periods import Period

ALL_GROUPS = "ALL"

# Maps each pollutant group to its file name token.
GROUP_TOKENS = {
    "CO": "42101",
    "NOX": "42603",
    "NO2": "42602",
    "O3": "44201",
    "PM25_FRM": "88101",
    "PM25_NONFRM": "88502",
    "PM10": "81102",
    "SO2": "42401",
    "NONOXNOY": "NONOxNOy",
    "VOCS": "VOCS",
    "SPEC": "SPEC",
    "HAPS": "HAPS",
    "LEAD": "LEAD",
}

_ARCHIVE_NAME = r"^(hourly|daily)_([A-Za-z0-9]+)_([0-9]{4})\.zip\z"
_CSV_NAME = r"^(hourly|daily)_(?:\w+_)?([A-Za-z0-9]+)_([0-9]{4})\.csv\z"


def parse_groups(names: Iterable[str] | str) -> list[str]:
    """Resolve case-insensitive ``names`` to pollutant groups; ``ALL`` selects every group."""
    requested = {
        name.upper() for name in ([names] if isinstance(names, str) else names)
    }
    if unknown := requested - {ALL_GROUPS, *GROUP_TOKENS}:
        raise ValueError(
            f"Unknown pollutant groups {sorted(unknown)}; choose ALL or from {[*GROUP_TOKENS]}"
        )
    return [
        group for group in GROUP_TOKENS if group in requested or ALL_GROUPS in requested
    ]


def tag_archives(archives_df: DataFrame) -> DataFrame:
    """Add ``time_average``, ``file_token``, ``year`` and ``pollutant_group``, parsed from the archive name.

    All four are null if the name doesn't match the convention. For an unknown token, only the group is null.
    """
    return _tag_files(archives_df, _ARCHIVE_NAME)


def tag_csv_files(files_df: DataFrame) -> DataFrame:
    """Add the same columns as ``tag_archives``, parsed from the names of extracted CSV files."""
    return _tag_files(files_df, _CSV_NAME)


def csv_name() -> Column:
    """Build the extracted CSV file name for a tagged archive, including the group if it differs from the token."""
    group = F.nullif("pollutant_group", "file_token")
    year_suffix = F.format_string("%04d.csv", "year")
    return F.concat_ws("_", "time_average", group, "file_token", year_suffix)


def select_datasets(
    tagged_df: DataFrame,
    period: Period | str | None = None,
    groups: Iterable[str] | str | None = None,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Filter tagged files, or rows loaded from them, by period, groups and years; ``None`` matches any value."""
    condition = F.col("year").isNotNull()
    if period is not None:
        condition &= F.col("time_average") == Period(period)
    if groups is not None:
        condition &= F.col("pollutant_group").isin(parse_groups(groups))
    if years is not None:
        condition &= F.col("year").isin([int(year) for year in years])
    return tagged_df.filter(condition)


def select_archives(
    archives_df: DataFrame,
    period: Period | str | None = None,
    groups: Sequence[str] | str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Tag archives and apply ``select_datasets``, adding path predicates that can be pushed down to the scan."""
    path = F.col("file_path")
    path_filter = (
        path.endswith(".zip")
        if years is None
        else any_of(path.endswith(f"_{int(year):04}.zip") for year in years)
    )
    if groups is not None:
        prefix = "" if period is None else Period(period)
        path_filter &= any_of(
            path.contains(f"{prefix}_{GROUP_TOKENS[group]}_")
            for group in parse_groups(groups)
        )
    elif period is not None:
        path_filter &= path.contains(f"{Period(period)}_")
    return select_datasets(
        tag_archives(archives_df.filter(path_filter)), period, groups, years
    )


def _tag_files(files_df: DataFrame, pattern: str) -> DataFrame:
    file_name = F.substring_index("file_path", "/", -1)
    period, token, year = (
        F.nullif(F.regexp_extract(file_name, pattern, index), F.lit(""))
        for index in (1, 2, 3)
    )
    tags = {"time_average": period, "file_token": token, "year": year.cast("int")}
    token_to_group = {token: group for group, token in GROUP_TOKENS.items()}
    return files_df.withColumns(tags).withColumn(
        "pollutant_group", map_lookup(F.col("file_token"), token_to_group)
    )
