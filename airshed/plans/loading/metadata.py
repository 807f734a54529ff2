"""Load the monitor metadata file."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.objectives import get_first_objectives, parse_objective_records
from airshed.scratch import new_scratch_path
from airshed.session import run_concurrently
from airshed.sinks.commits import CommitLog
from airshed.sources.tables import Tables


def load_objectives(lines: DataFrame, out_dir: str, reload: bool = False) -> DataFrame:
    """Write and return a table with one objective per monitor. Invalid records are written to ``quarantine``.

    A previously committed table is reused unless ``reload`` is set. Set it when the metadata has changed.
    """
    spark = lines.sparkSession
    commit_log = CommitLog(spark, out_dir)
    objectives = get_first_objectives(lines)
    if reload or commit_log.latest() is None:
        rejected = (
            parse_objective_records(lines)
            .filter("reason IS NOT NULL")
            .select("line_no", "line_text", "reason")
        )
        with commit_log.new() as folder:
            run_concurrently(
                spark,
                lambda: objectives.write.parquet(f"{folder}/objectives"),
                lambda: rejected.write.parquet(f"{folder}/quarantine"),
            )
    return spark.read.schema(objectives.schema).parquet(
        f"{commit_log.latest()}/objectives"
    )


def monitor_objective_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the mixed-record metadata file into a table with one objective per monitor."""
    return load_objectives(
        Tables(spark, data_dir).read("monitor_lines"),
        out_dir or new_scratch_path(spark, "objectives"),
    )
