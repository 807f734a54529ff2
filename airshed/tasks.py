"""Tasks of a bounded size, whose number grows with the input.

Spark sizes tasks by compressed bytes. A reading takes some five bytes in Parquet and some two hundred in a hash table
or a sort, so a task of the usual size would need gigabytes of memory.
"""

import inspect
import math
import re
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import wraps
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.scratch import materialize
from airshed.session import applied_settings, run_with_metrics, get_shuffle_partitions

# The bytes of files that a task scans, and those whose rows share a partition of a shuffle.
SCAN_BYTES = 8 * 2**20
PARTITION_BYTES = 4 * 2**20
# Small partitions are merged up to so many shuffled bytes.
MERGED_BYTES = 4 * 2**20
# The most rows that a task may group as it scans them, and the rows that share a partition of a shuffle.
SCAN_ROWS = 2_000_000
PARTITION_ROWS = 750_000

_UNKNOWN_BYTES = 2**63 - 1
_ROWS_PER_TASK_ID = 2**33
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def estimate_input_bytes(rows: DataFrame) -> int:
    """The size of the tables that ``rows`` are computed from, as far as it is known."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        sources.apply(number).stats().sizeInBytes() for number in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


class Scan(NamedTuple):
    """How many rows a scan gives, in all and in its largest task."""

    n_rows: int = 0
    most_in_a_task: int = 0

    def mark(self, rows: DataFrame) -> DataFrame:
        """Name each row's ``scan_task`` for ``dealt_out``, if a task has more rows than it can group."""
        return (
            rows.withColumn("scan_task", F.spark_partition_id())
            if self.most_in_a_task > SCAN_ROWS
            else rows
        )


def row_index_in_partition() -> Column:
    """A row's number within its task, from 0."""
    return F.monotonically_increasing_id() % _ROWS_PER_TASK_ID


def count_scan(
    rows: DataFrame, action: Callable[[DataFrame], object], *metrics: Column
) -> tuple[Scan, dict]:
    """Run an ``action`` that reads all ``rows`` once, in bounded tasks, and give their counts and other ``metrics``.

    A Parquet row group can't be split, so it fills one task whatever its size.
    """
    counts = F.expr("count(*) AS n_rows"), F.expr(
        "coalesce(max(row_no) + 1, 0) AS most_in_a_task"
    )
    with limit_task_size(rows):
        found = run_with_metrics(
            rows.withColumn("row_no", row_index_in_partition()),
            action,
            *counts,
            *metrics,
        )
    return Scan(*(found.pop(name, 0) for name in Scan._fields)), found


def repartition_if_marked(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows that are about to be grouped, dealt out to smaller tasks first if ``Scan.mark`` marked them.

    A scan task's rows that share ``keys`` stay side by side, where they compress well. Those of different scan tasks
    stay apart, so a frequent key is still summed up by many tasks.
    """
    return rows.repartition(*keys, "scan_task") if "scan_task" in rows.columns else rows


def limit_task_size(rows: DataFrame, n_rows: int = 0) -> AbstractContextManager[None]:
    """Within a block, size the session's tasks for work on ``rows``. Settings that ask for smaller tasks stay.

    Rows that compress unusually well get enough tasks only if their number, ``n_rows``, is given.
    """
    spark = rows.sparkSession
    needed = math.ceil(
        max(estimate_input_bytes(rows) / PARTITION_BYTES, n_rows / PARTITION_ROWS)
    )
    settings = {
        "spark.sql.shuffle.partitions": max(get_shuffle_partitions(spark), needed)
    }
    if initial := spark.conf.get(_INITIAL_PARTITIONS, None):
        settings[_INITIAL_PARTITIONS] = max(int(initial), needed)
    for name, most in (
        ("spark.sql.files.maxPartitionBytes", SCAN_BYTES),
        ("spark.sql.adaptive.advisoryPartitionSizeInBytes", MERGED_BYTES),
    ):
        settings[name] = min(_parse_byte_size(spark.conf.get(name, str(most))), most)
    return applied_settings(
        spark, {name: str(value) for name, value in settings.items()}
    )


def in_bounded_tasks(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a step run in ``bounded_tasks`` for its first argument.

    Settings count only while a plan runs, so the result is computed at once and kept in a working folder, unless the
    whole input would fit one task.
    """

    @wraps(step)
    def run(*arguments, **options) -> DataFrame:
        rows, *_ = inspect.signature(step).bind(*arguments, **options).args
        if estimate_input_bytes(rows) <= SCAN_BYTES:
            return step(*arguments, **options)
        with limit_task_size(rows):
            return materialize(step(*arguments, **options), step.__name__)

    return run


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
