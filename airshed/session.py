"""SparkSession setup tuned for these jobs, and session-level helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A reading takes only a few bytes in Parquet, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_EXCLUDED_RULES = "spark.sql.adaptive.optimizer.excludedRules"
_PROPAGATE_EMPTY_RELATION_RULE = (
    "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured with ``SETTINGS``, overridden by ``settings``. No job requires these settings."""
    builder = SparkSession.builder.appName("airshed").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_with_metrics(
    df: DataFrame, action: Callable[[DataFrame], object], *metrics: Column
) -> dict:
    """Run an ``action`` that scans all of ``df`` once, and return the named ``metrics`` observed during the scan.

    Returns an empty dict if Spark can determine the action's result without reading any data.
    """
    spark = df.sparkSession
    observation = Observation()
    # If the action filters out every row, AQE would prune the completed scan from the plan and lose its metrics.
    with applied_settings(
        spark,
        {
            _EXCLUDED_RULES: f"{spark.conf.get(_EXCLUDED_RULES, '')},{_PROPAGATE_EMPTY_RELATION_RULE}"
        },
    ):
        action(df.observe(observation, *metrics))
    return observation.get if observation._jo.getRow().size() else {}


@contextmanager
def applied_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply any ``settings`` that the user hasn't already set."""
    return applied_settings(
        spark,
        {key: settings[key] for key in settings if spark.conf.get(key, None) is None},
    )
