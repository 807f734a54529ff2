"""Scratch directories and intermediate tables in storage that survives executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Name an unused folder under ``spark.checkpoint.dir``.

    All folders of an application share one parent, ``airshed-<application id>``, which can be dropped once
    the application has ended. Only a local session may leave the setting unset.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = f"file:{_get_local_temp_dir().name}"
    return f"{base_dir.rstrip('/')}/airshed-{sc.applicationId}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch directory as Parquet and read it back.

    This truncates the lineage, lets several steps reuse the result, and gives downstream joins accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="airshed-", ignore_cleanup_errors=True)
