"""Validate a table of user-entered export requests and run them as one batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import Catalog
from airshed.functions.codes import is_fips, may_match_code, unpadded
from airshed.functions.times import extract_year
from airshed.functions.units import Unit
from airshed.functions.values import any_of
from airshed.operators.joins import broadcast_if_small, join_skewed_lookup
from airshed.operators.layouts import AMET_VALUES
from airshed.periods import Period
from airshed.plans.exports.export import Export, export_readings
from airshed.scratch import new_scratch_path
from airshed.sources.tables import Tables

_SOURCE_KEY = ("time_average", "parameter_code")


def validate_requests(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Add a ``reason`` column with each request's first failed check, or null if the request is valid."""
    known_parameters = catalog.pollutants.select(
        "parameter_code", F.lit(True).alias("is_catalogued")
    )
    state_ok, county_ok = (
        F.isnull(codes) | F.forall(codes, is_fips)
        for codes in ("state_list", "county_list")
    )
    checks = {
        "bad_period": F.col("time_average").isin([period.value for period in Period]),
        "bad_years": F.isnotnull("year_list"),
        "bad_code": state_ok & county_ok,
        "unknown_parameter": F.col("is_catalogued"),
        "no_label": F.isnotnull("pollutant_label"),
        "bad_unit": F.col("target_unit").isin([unit.value for unit in Unit]),
    }
    reason = F.coalesce(
        *(F.when(~passed.eqNullSafe(True), name) for name, passed in checks.items())
    )
    joined = requests.join(
        broadcast_if_small(known_parameters), "parameter_code", "left"
    )
    return joined.select(*requests.columns, reason.alias("reason"))


def build_pushdown_filter(validated_requests: DataFrame) -> Column:
    """Build a pushdown predicate from literal periods, parameters and states that keeps every requested row.

    Its size is bounded by the catalog and the 1,000 possible codes, regardless of the number of requests.
    """
    states = validated_requests.filter("reason IS NULL").select(
        *_SOURCE_KEY, F.explode_outer("state_list").alias("state")
    )
    filter_values = states.groupBy("time_average").agg(
        F.collect_set("parameter_code"),
        F.when(F.bool_and(F.isnotnull("state")), F.collect_set("state")),
    )
    return any_of(
        (F.col("time_average") == period)
        & F.col("parameter_code").isin(sorted(parameters))
        & (
            F.lit(True)
            if state_codes is None
            else may_match_code(F.col("state_code"), state_codes)
        )
        for period, parameters, state_codes in filter_values.collect()
    )


def match_requests(df: DataFrame, validated_requests: DataFrame) -> DataFrame:
    """Join each row to every valid request that selects it, so that all requests share one scan.

    ``df`` must have period, parameter, state, county and ``year`` columns. A row with a null year matches any
    non-empty year list, so that it can be quarantined.
    """
    valid_requests = validated_requests.filter("reason IS NULL").select(
        "request_id",
        *_SOURCE_KEY,
        "year_list",
        *(
            F.transform(codes, unpadded).alias(codes)
            for codes in ("state_list", "county_list")
        ),
        F.col("pollutant_label").alias("pollutant"),
        "target_unit",
    )
    normalized = df.withColumns(
        {level: unpadded(F.col(f"{level}_code")) for level in ("state", "county")}
    )
    return (
        join_skewed_lookup(normalized, valid_requests, _SOURCE_KEY)
        .filter("state_list IS NULL OR array_contains(state_list, state)")
        .filter("county_list IS NULL OR array_contains(county_list, county)")
        .filter(
            "IF(year IS NULL, size(year_list) > 0, array_contains(year_list, year))"
        )
        .drop("state", "county", "state_list", "county_list", "year_list")
    )


def dry_run(requests: DataFrame, readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each request's ``status`` and matching row count (``n_rows``) without writing output."""
    validated_requests = validate_requests(requests, catalog)
    candidates = readings.filter(build_pushdown_filter(validated_requests))
    valid_readings = candidates.filter("valid_time").withColumn(
        "year", extract_year(F.col("date_local"))
    )
    counts = valid_readings.groupBy(
        *_SOURCE_KEY, "year", "state_code", "county_code"
    ).count()
    request_counts = (
        match_requests(counts, validated_requests)
        .groupBy("request_id")
        .agg(F.sum("count").alias("n_rows"))
    )
    return validated_requests.join(request_counts, "request_id", "left").selectExpr(
        "request_id",
        "coalesce(reason, IF(n_rows IS NULL, 'empty', 'ok')) AS status",
        "IF(reason IS NULL, coalesce(n_rows, 0), NULL) AS n_rows",
    )


def run_requests(
    requests: DataFrame, readings: DataFrame, catalog: Catalog, out_dir: str
) -> Export:
    """Write AMET value files per request and year. Invalid requests are quarantined under ``requests``."""
    validated_requests = validate_requests(requests, catalog)
    candidates = readings.filter(build_pushdown_filter(validated_requests)).withColumn(
        "year", extract_year(F.col("date_local"))
    )
    years = F.explode_outer("year_list").alias("file_year")
    return export_readings(
        match_requests(candidates, validated_requests),
        catalog,
        [AMET_VALUES],
        out_dir,
        unit=F.col("target_unit"),
        by=("request_id",),
        set_aside={"requests": validated_requests.filter("reason IS NOT NULL")},
        expected=validated_requests.filter("reason IS NULL").select(
            "time_average", "request_id", years
        ),
    )


def export_request_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate export requests before a run and flag those that match no rows."""
    tables = Tables(spark, data_dir)
    return dry_run(
        tables.read("export_requests"), tables.all_readings(), tables.catalog()
    )


def requested_exports_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every valid request, each with its own period, years, region, parameter, label and unit."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "requests")
    export = run_requests(
        tables.read("export_requests"), tables.all_readings(), tables.catalog(), out_dir
    )
    return export.lines().select("request_id", *AMET_VALUES.field_names)
