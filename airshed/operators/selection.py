"""Region and pollutant filters. Arguments are validated when the plan is built, before any data is read."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.codes import code_in, parse_fips
from airshed.functions.values import map_lookup

_LEVEL_COLUMNS = {"state": "state_code", "county": "county_code"}


def filter_region(
    readings: DataFrame, codes: Iterable[int | str] | None, level: str = "state"
) -> DataFrame:
    """Filter to the given states or counties, comparing codes numerically.

    ``None`` keeps all rows and an empty list keeps none. County codes are only unique within a state, so also
    filter by state to select specific counties.
    """
    column = _LEVEL_COLUMNS.get(level.lower())
    if column is None:
        raise ValueError(f"The level is 'state' or 'county', got {level!r}")
    if codes is None:
        return readings
    fips_codes = parse_fips(codes)
    return readings.filter(code_in(F.col(column), fips_codes))


def filter_parameters(df: DataFrame, parameters: Iterable[str]) -> DataFrame:
    """Filter readings or metadata records to the given parameter codes."""
    return df.filter(F.col("parameter_code").isin(list(parameters)))


def validate_labels(labels: Mapping[str, str]) -> None:
    """Raise ``ValueError`` if labels are missing, empty or duplicated, since each must name a distinct output."""
    if not labels or not all(labels.values()):
        raise ValueError("Give at least one parameter, and a label for each")
    if duplicates := [
        label for label, count in Counter(labels.values()).items() if count > 1
    ]:
        raise ValueError(f"Labels used for more than one parameter: {duplicates}")


def select_pollutants(readings: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Filter to the parameters in ``labels`` and add each parameter's label as ``pollutant``."""
    validate_labels(labels)
    label = map_lookup(F.col("parameter_code"), labels)
    return filter_parameters(readings, labels).withColumn("pollutant", label)
