"""The Parquet tables of a corpus and their required columns. Extra columns are allowed.

- ``documents``: ``doc_id``, ``text``, ``source``
- ``labels``: ``doc_id``, ``quality`` (0 or 1), ``toxic`` (0 or 1), for a subset of the documents
- ``benchmark``: ``item_id``, ``text``
- ``pages``: ``page_id``, ``url``, ``html``
"""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.joins import estimated_bytes

_MIN_BYTES_PER_TASK = 2**18
_AUTO_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table across cores if its files may be too small to split. Large tables aren't shuffled."""
    size_bytes = estimated_bytes(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(parallelism, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < parallelism * _AUTO_SPLIT_BYTES
        else df
    )
