"""General-purpose column expressions for numbers and labels."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences up to this size are treated as floating-point error and never count as exceeding a threshold.
TOLERANCE = 1e-9


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Aggregates skip nulls, whereas a single NaN propagates to the mean."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small literal map; null if it is missing."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), key
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))
