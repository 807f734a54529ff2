"""Exact order statistics for groups that may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.joins import join_skewed_lookup
from airshed.scratch import materialize

ROWS_PER_TASK = 500_000

Step = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame, keys: Sequence[str], in_one_task: Step, across_tasks: Step
) -> DataFrame:
    """Apply ``in_one_task`` to groups of up to ``ROWS_PER_TASK`` rows and ``across_tasks`` to larger groups.

    The two transforms must be equivalent. The first needs one shuffle; the second needs several passes, but only
    over the few oversized groups. Key columns must not be null.
    """
    group_sizes = df.groupBy(*keys).count()
    large_groups = materialize(
        group_sizes.filter(F.col("count") > ROWS_PER_TASK).select(*keys), "large-groups"
    )
    if large_groups.isEmpty():
        return in_one_task(df)
    large_rows = materialize(
        join_skewed_lookup(df, large_groups, keys, "left_semi"), "large-group-rows"
    )
    return in_one_task(
        join_skewed_lookup(df, large_groups, keys, "left_anti")
    ).unionByName(across_tasks(large_rows))


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``group_size`` and a 1-based ``row_no``, partitioned by ``keys`` and sorted by ``order``."""

    def number_with_window(small_groups: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*keys)
        row_no = F.row_number().over(group_window.orderBy(*order)).cast("bigint")
        return small_groups.withColumns(
            {"row_no": row_no, "group_size": F.count("*").over(group_window)}
        )

    return apply_by_group_size(
        df,
        keys,
        number_with_window,
        lambda large: _distributed_row_number(large, keys, order),
    )


def distributed_medians(
    df: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Compute the exact median of a non-null ``value`` per ``keys``. Spark's built-in buffers a group in one task."""
    numbered = _distributed_row_number(
        df.select(*keys, value.alias(name)), keys, [name]
    )
    middle_rows = numbered.filter("abs(2 * row_no - group_size - 1) <= 1")
    return middle_rows.groupBy(*keys).agg(F.avg(name).alias(name))


def _distributed_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Number rows by adding offsets to consecutive IDs in each range partition. Only the offsets need a window."""
    # The source partition ID is the last sort key, so even a long run of equal rows can be split across partitions.
    sorted_df = df.withColumn("origin", F.spark_partition_id()).sort(
        *keys, *order, "origin"
    )
    id_cols = {
        "slice": F.spark_partition_id(),
        "row_id": F.monotonically_increasing_id(),
    }
    indexed = materialize(sorted_df.withColumns(id_cols).drop("origin"), "sorted-rows")
    group_window = Window.partitionBy(*keys)
    offsets = (
        indexed.groupBy(*keys, "slice")
        .agg(F.count("*").alias("n"), F.max("row_id").alias("last_id"))
        .select(
            *keys,
            "slice",
            (F.sum("n").over(group_window.orderBy("slice")) - F.col("last_id")).alias(
                "offset"
            ),
            F.sum("n").over(group_window).alias("group_size"),
        )
    )
    numbered = join_skewed_lookup(indexed, offsets, [*keys, "slice"])
    return numbered.selectExpr(*df.columns, "row_id + offset AS row_no", "group_size")
