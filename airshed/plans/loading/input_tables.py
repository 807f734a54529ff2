"""Build the input tables for the built-in jobs from fetched archives."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.datasets import ALL_GROUPS, select_archives
from airshed.operators.objectives import with_objective
from airshed.operators.readings import MONITOR
from airshed.periods import Period
from airshed.scratch import new_scratch_path
from airshed.session import create_empty_df, run_concurrently
from airshed.sinks.commits import CommitLog
from airshed.sinks.observation_store import ObservationStore
from airshed.sources import us_defaults
from airshed.sources.lookup_files import LookupFiles
from airshed.sources.schemas import MONITOR_LINES_SCHEMA, TABLE_SCHEMAS
from airshed.sources.tables import Tables


def write_input_tables(
    spark: SparkSession,
    store: ObservationStore,
    out_dir: str,
    monitor_lines: DataFrame | None = None,
    lookups: LookupFiles = LookupFiles(),
) -> str:
    """Write observations, metadata and lookup tables to a new directory under ``out_dir``, and return its path.

    A reading's ``received_at`` is its archive's fetch time. Unused free-text columns, such as remarks, are null.
    If ``monitor_lines`` is omitted, that table is written empty and no monitor has an objective.
    """
    catalog = us_defaults.catalog(spark)
    tables = {
        **{f"{period}_obs": store.observations(period) for period in Period},
        "monitor_lines": (
            create_empty_df(spark, MONITOR_LINES_SCHEMA)
            if monitor_lines is None
            else monitor_lines
        ),
        "pollutants": catalog.pollutants,
        "unit_labels": catalog.units,
        "state_codes": lookups.states(spark),
        "adjacency_lines": lookups.adjacency_lines(spark),
    }

    def write_table(name: str, folder: str) -> None:
        tables[name].to(StructType.fromDDL(TABLE_SCHEMAS[name])).write.parquet(
            f"{folder}/{name}.parquet"
        )

    with CommitLog(spark, out_dir).new() as folder:
        run_concurrently(
            spark, *(partial(write_table, name, folder) for name in tables)
        )
    return folder


def summarize_loaded_monitors(tables: Tables) -> DataFrame:
    """Return the row count, first and last arrival times, and objective for each period and monitor."""
    grouped = tables.all_readings().groupBy("time_average", *MONITOR)
    monitor_stats = grouped.agg(
        F.count("*").alias("n_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return with_objective(monitor_stats, tables.objectives()).select(
        *monitor_stats.columns, "monitor_objective"
    )


def archives_to_input_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookups: LookupFiles = LookupFiles(),
) -> DataFrame:
    """Build the input tables from fetched archives and the metadata file, and return a per-monitor summary.

    Archives are loaded once into ``<out_dir>/store``, which also holds the quarantined records. Each run publishes
    a new version of the tables under ``<out_dir>/tables``.
    """
    source_tables = Tables(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "input-tables")
    store = ObservationStore(spark, f"{out_dir}/store")
    store.load(
        select_archives(source_tables.read("source_archives"), groups=ALL_GROUPS)
    )
    folder = write_input_tables(
        spark, store, f"{out_dir}/tables", source_tables.read("monitor_lines"), lookups
    )
    return summarize_loaded_monitors(Tables(spark, folder))
