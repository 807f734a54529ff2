"""Tests comparing approximate aggregations and samples with exact results."""

import math
from collections import Counter

from airshed.periods import Period
from airshed.plans.inventory.contents import approx_network_coverage
from airshed.plans.summaries.hourly import QUANTILES, approx_concentration_quantiles
from airshed.plans.summaries.regional import stratified_audit_sample, stratified_sample
from airshed.sources.tables import Tables
from tests.comparison import assert_same_rows, run_sql, collect_tuples


def test_approx_coverage_is_within_five_percent(spark, test_data):
    counts_sql = """
        SELECT parameter_code, year, count(*), count(DISTINCT site_id), count(DISTINCT (site_id, obs_date))
        FROM readings WHERE dateon IS NOT NULL AND measurement IS NOT NULL
        GROUP BY parameter_code, ROLLUP (year)"""
    expected = {row[:3]: row[3:] for row in run_sql(test_data / "sf0.1", counts_sql)}
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(
            approx_network_coverage(spark, str(test_data / "sf0.1"))
        )
    }
    assert actual.keys() == expected.keys()
    for key, estimates in actual.items():
        for estimate, count in zip(estimates, expected[key], strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, test_data):
    sorted_values_sql = "SELECT parameter_code, state_fips, year, count(*), list(ugm3 ORDER BY ugm3) FROM hourly GROUP BY ALL"
    expected = {
        row[:4]: row[4] for row in run_sql(test_data / "sf0.1", sorted_values_sql)
    }
    actual = {
        row[:4]: row[4:]
        for row in collect_tuples(
            approx_concentration_quantiles(spark, str(test_data / "sf0.1"))
        )
    }
    assert actual.keys() == expected.keys()
    for key, values in expected.items():
        assert list(actual[key]) == sorted(actual[key])
        for quantile, estimate in zip(QUANTILES.values(), actual[key], strict=True):
            min_rank = math.floor((quantile - 0.005) * len(values))
            max_rank = math.ceil((quantile + 0.005) * len(values)) + 1
            assert (
                values[max(min_rank, 1) - 1] - 1e-9
                <= estimate
                <= values[min(max_rank, len(values)) - 1] + 1e-9
            )


def test_stratified_sample_meets_quotas_and_is_unbiased_and_deterministic(
    spark, medium_dir
):
    site_days_sql = """
        SELECT site_id, parameter_code, obs_date, state_fips, value,
            count(*) OVER (PARTITION BY state_fips, parameter_code)
        FROM site_days"""
    population = {row[:3]: row for row in run_sql(medium_dir, site_days_sql)}
    sample = collect_tuples(stratified_audit_sample(spark, medium_dir))
    assert_same_rows(sample, [population[key] for key in {row[:3] for row in sample}])
    stratum_quotas = {(row[3], row[1]): min(20, row[5]) for row in population.values()}
    assert Counter((row[3], row[1]) for row in sample) == stratum_quotas
    for year, sampled_count in Counter(row[2].year for row in sample).items():
        expected_count = sum(
            min(20 / row[5], 1) for row in population.values() if row[2].year == year
        )
        assert abs(sampled_count - expected_count) <= 1.5 * math.sqrt(len(sample))

    repartitioned_df = (
        Tables(spark, medium_dir)
        .concentrations(Period.DAILY)
        .repartition(7, "received_at")
    )
    assert_same_rows(stratified_sample(repartitioned_df), sample)
    assert {
        row[:3] for row in collect_tuples(stratified_sample(repartitioned_df, seed=1))
    } != {row[:3] for row in sample}
