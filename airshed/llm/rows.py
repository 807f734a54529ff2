"""Helpers for joining computed results back to their source rows.

Source columns are packed into a single struct for the join to avoid column name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.operators.joins import join_skewed_lookup


def document_key() -> Column:
    """Return a join key that distinguishes documents with null or reused ids. Rows with equal id and text share it."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def left_join_lookup(df: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Left join ``lookup`` on ``key``, adding its non-key columns and replacing any columns with the same names."""
    value_columns = [name for name in lookup.columns if name != "key"]
    return join_skewed_lookup(
        _pack_with_key(df.drop(*value_columns), key), lookup, ["key"], "left"
    ).select("row.*", *value_columns)


def filter_by_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, how: str
) -> DataFrame:
    """Keep the rows whose ``key`` is present in (``left_semi``) or absent from (``left_anti``) ``lookup``."""
    return join_skewed_lookup(
        _pack_with_key(df, key), lookup.select("key"), ["key"], how
    ).select("row.*")


def _pack_with_key(df: DataFrame, key: Column) -> DataFrame:
    return df.select(F.struct("*").alias("row"), key.alias("key"))
