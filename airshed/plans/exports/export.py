"""Shared export pipeline: convert units, quarantine invalid rows, aggregate and write."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airshed.catalog import Catalog
from airshed.functions.times import extract_year
from airshed.functions.units import Unit
from airshed.operators.conversion import (
    filter_accepted,
    convert,
    filter_rejected,
    screen_readings,
)
from airshed.operators.joins import is_small, join_salted
from airshed.operators.layouts import EXT, EXT_INSTRUMENT, Layout, has_keys
from airshed.operators.readings import MONITOR, POSITION
from airshed.periods import Period
from airshed.scratch import materialize
from airshed.session import use_default_settings, run_concurrently
from airshed.sinks.commits import CommitLog
from airshed.sinks.csv_outputs import CsvOutputs, write_csv
from airshed.sinks.manifest import read_manifest, write_manifest
from airshed.tasks import limit_task_size, count_scan, repartition_if_marked

# Without this, a finished layout's shuffle files stay on disk until the next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Export:
    """A completed export run: ``<folder>/<layout>/...``, its ``manifest`` and ``quarantine/<kind>``."""

    spark: SparkSession
    folder: str
    outputs: Sequence[CsvOutputs]

    def lines(self, layout: Layout | None = None) -> DataFrame:
        """Read the exported lines for ``layout``, which defaults to the run's first layout."""
        return next(
            output for output in self.outputs if layout in (None, output.layout)
        ).read()

    def manifest(self) -> DataFrame:
        """Read the manifest, which lists each output's name, files and line count."""
        return read_manifest(self.spark, self.folder)

    def quarantined(self, kind: str = "readings") -> DataFrame:
        """Read the quarantined rows of the given kind, each with its rejection ``reason``."""
        return self.spark.read.parquet(f"{self.folder}/quarantine/{kind}")


def export_readings(
    readings: DataFrame,
    catalog: Catalog,
    layouts: Sequence[Layout],
    out_dir: str,
    *,
    unit: Unit | str | Column = Unit.UG_M3,
    by: Sequence[str] = ("parameter_code",),
    objectives: DataFrame | None = None,
    legacy: bool = False,
    strict: bool = False,
    set_aside: Mapping[str, DataFrame] | None = None,
    expected: DataFrame | None = None,
    compressed: bool = False,
) -> Export:
    """Write the readings in each layout, partitioned by period, the ``by`` columns and year.

    Each run writes to a new directory under ``out_dir``, which ``get_latest_export_dir`` returns once the run
    is committed. The ``pollutant`` and ``file_year`` columns are optional and default to the catalog's pollutant
    name and the year of the reading. The by-objective layout requires monitor ``objectives``.

    Readings with an invalid time or an unconvertible unit are quarantined, or fail the run if ``strict`` is set.
    Rows rejected upstream can be passed in ``set_aside`` to be quarantined too. ``legacy`` reproduces the defects
    of earlier exports, for comparison with past studies.

    The manifest lists all outputs. Any ``expected`` output (``time_average``, ``by``, ``file_year``) with no
    lines is listed as empty. If ``compressed`` is set, the part files are gzipped.
    """
    if objectives is None and any(layout.needs_objectives for layout in layouts):
        raise ValueError("The layout by objective needs monitor objectives")
    spark = readings.sparkSession
    converted = convert(readings, catalog, unit, legacy=legacy)
    if strict and (rejected_row := filter_rejected(converted, *by).first()):
        raise ValueError(f"A reading can't be exported: {rejected_row.asDict()}")
    defaults = {"pollutant": F.col("pollutant_name"), "file_year": F.year("obs_date")}
    missing_columns = {
        name: default
        for name, default in defaults.items()
        if name not in readings.columns
    }
    partition_columns = ["time_average", *by, "file_year"]
    output_keys = list(dict.fromkeys([*partition_columns, "pollutant", "unit"]))

    def write_layout(
        layout: Layout,
        accepted: DataFrame,
        folder: str,
        known_outputs: Sequence[Row] | None,
    ) -> CsvOutputs:
        df = (
            _join_objectives(accepted, objectives, output_keys)
            if layout.needs_objectives
            else accepted
        )
        return write_csv(
            layout.lines(df, output_keys, legacy),
            layout,
            folder,
            partition_columns,
            compressed,
            known_outputs,
        )

    def write_quarantine(scanned: DataFrame, folder: str) -> None:
        quarantine = {"readings": filter_rejected(scanned, *by), **(set_aside or {})}
        # Rebalance to avoid small files: nearly every task rejects a few rows and would write its own file.
        writers = {
            f"{folder}/quarantine/{kind}": df.hint("rebalance").write
            for kind, df in quarantine.items()
        }
        run_concurrently(
            spark, *(partial(writer.parquet, path) for path, writer in writers.items())
        )

    output_columns = _output_columns_by_layout(
        layouts, partition_columns, missing_columns
    )
    validated = screen_readings(readings, catalog, unit, legacy, **output_columns)
    output_aggs = [F.collect_set(name).alias(name) for name in output_columns]
    with use_default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS), CommitLog(
        spark, out_dir
    ).new() as folder:
        scan, outputs_by_layout = count_scan(
            validated, partial(write_quarantine, folder=folder), *output_aggs
        )
        accepted = scan.mark(filter_accepted(converted).withColumns(missing_columns))
        with limit_task_size(readings, scan.n_rows):
            # Write sequentially so that only one layout's shuffle files are on disk at a time.
            outputs = [
                write_layout(
                    layout, accepted, folder, outputs_by_layout.get(layout.name)
                )
                for layout in layouts
            ]
            write_manifest(folder, outputs, expected)
    return Export(spark, folder, outputs)


def build_expected_outputs(
    labels: DataFrame,
    periods: Sequence[Period | str],
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return one expected output per label row, period and year. Without ``years``, the year is null (any year)."""
    by_period = labels.withColumn(
        "time_average", F.explode(F.lit([str(period) for period in periods]))
    )
    return by_period.withColumn(
        "file_year", F.explode_outer(F.lit(list(years or [])).cast("array<int>"))
    )


def get_latest_export_dir(spark: SparkSession, out_dir: str) -> str | None:
    """Return the latest committed run's directory for downstream use, or ``None`` if there is none."""
    return CommitLog(spark, out_dir).latest()


def _output_columns_by_layout(
    layouts: Sequence[Layout],
    partition_columns: Sequence[str],
    missing_columns: Mapping[str, Column],
) -> dict[str, Column]:
    """Map layout names to a struct identifying an accepted reading's output, or null if it produces no line.

    Covers only layouts with headers, except the by-objective layout, where the reading alone doesn't determine this.
    """
    columns = {
        name: missing_columns.get(name, F.col(name))
        for name in (*partition_columns, "pollutant")
    }
    if "file_year" in missing_columns:
        # The date isn't parsed yet, so extract the year from the raw string.
        columns["file_year"] = extract_year(F.col("date_local"))
    output_key = F.struct(*(column.alias(name) for name, column in columns.items()))
    return {
        layout.name: F.when(has_keys(layout.order), output_key)
        for layout in layouts
        if layout in (EXT, EXT_INSTRUMENT)
    }


def _join_objectives(
    readings: DataFrame, objectives: DataFrame, output_keys: Sequence[str]
) -> DataFrame:
    """Inner join the readings to their monitor objectives.

    If the objectives are too large to broadcast, pre-aggregate by monitor, position and start time to shuffle less.
    """
    objectives = objectives.select(*MONITOR, "monitor_objective")
    if is_small(objectives) or is_small(
        objectives := materialize(objectives, "objectives")
    ):
        return readings.join(F.broadcast(objectives), list(MONITOR))
    series_keys = list(dict.fromkeys([*output_keys, *MONITOR, *POSITION]))
    grouped = repartition_if_marked(readings, series_keys).groupBy(
        *dict.fromkeys([*series_keys, "dateon"])
    )
    means = grouped.agg(
        F.avg("value").alias("value"), F.count("value").alias("n_averaged")
    )
    return join_salted(means, objectives, MONITOR, "inner")
