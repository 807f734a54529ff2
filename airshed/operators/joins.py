"""Join helpers that broadcast only tables known to be small and use salting to handle key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.scratch import materialize
from airshed.session import get_shuffle_partitions

# Measured on compressed Parquet, so the in-memory table can be about 20 times larger.
BROADCAST_BYTES = 8 * 2**20
HOT_KEY_SAMPLE = 0.01


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is very large if the size is unknown."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size is at most ``BROADCAST_BYTES``."""
    return estimated_bytes(df) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small; otherwise return it unchanged for a shuffle join."""
    return F.broadcast(df) if is_small(df) else df


def join_skewed_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` with few rows per key; ``how`` is inner or any left join.

    A small lookup is broadcast. Otherwise each hot key is salted in proportion to its share of the fact rows,
    and only the lookup rows for those keys are replicated. Both strategies give the same result.
    """
    keys = list(keys)
    # Size estimates ignore filters and aggregation, so materialize a seemingly large lookup to get its actual size.
    if is_small(lookup) or is_small(lookup := materialize(lookup, "lookup")):
        return facts.join(F.broadcast(lookup), keys, how)
    hot_keys = F.broadcast(_find_hot_keys(facts, keys))
    num_salts = F.coalesce("ways", F.lit(1))
    # Salt by partition ID: unlike a random number it is stable across task retries, and unlike a row hash it
    # can spread duplicate rows.
    salted = facts.join(hot_keys, keys, "left").withColumn(
        "salt", F.spark_partition_id() % num_salts
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("ways")
        .join(replicated.drop("ways"), [*keys, "salt"], how)
        .drop("salt")
    )


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    num_salts: int = 16,
) -> DataFrame:
    """Join like ``join_skewed_lookup``, but in one pass and without scratch directories, for streaming micro-batches.

    Unless the lookup is small, the fact rows for every key are salted into ``num_salts`` buckets by row hash.
    """
    if is_small(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    salted = facts.withColumn("salt", F.pmod(F.hash(*facts.columns), F.lit(num_salts)))
    replicated = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def _find_hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Find keys that would fill multiple (``ways``) shuffle partitions. There are fewer such keys than partitions."""
    counts = facts.select(keys).sample(HOT_KEY_SAMPLE, seed=0).groupBy(keys).count()
    row_fraction = F.col("count") / counts.select(F.sum("count")).scalar()
    num_salts = F.ceil(row_fraction * get_shuffle_partitions(facts.sparkSession)).cast(
        "int"
    )
    return materialize(
        counts.select(*keys, num_salts.alias("ways")).filter("ways > 1"), "hot-keys"
    )
