"""Test outlier detection against neighboring sites. All readings are synthetic."""

import datetime
import re

from airshed.plans.quality.neighbors import unlike_neighbors
from tests.comparison import assert_same_rows, get_physical_plan
from tests.rows import make_df


def test_compares_neighbors_across_quarters_without_shuffling_by_date(spark):
    dates = [
        datetime.date(2011, 3, 31),
        datetime.date(2011, 4, 1),
        datetime.date(2011, 4, 2),
    ]
    values_by_site = {
        "a": (100.0, 1.0, 100.0),
        "b": (10.0, 10.0, 10.0),
        "c": (12.0, 12.0),
        "d": (14.0, 8.0),
    }
    rows = [
        ("88101", site, date, value, -80.0 + i, 33.0)
        for i, (site, values) in enumerate(values_by_site.items())
        for date, value in zip(dates, values, strict=False)
    ]
    schema = "parameter_code string, site_id string, obs_date date, value double, longitude double, latitude double"
    outliers_df = unlike_neighbors(make_df(spark, rows, schema))
    expected = [
        ("a", "88101", dates[0], 100.0, 3, 12.0, 100 / 12),
        ("a", "88101", dates[1], 1.0, 3, 10.0, 0.1),
    ]
    assert_same_rows(outliers_df, expected)
    assert not re.search(
        r"hashpartitioning\(.*obs_date", get_physical_plan(outliers_df)
    )
