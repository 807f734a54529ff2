"""The ``airshed`` command-line interface. Inherits the cluster configuration when run with ``spark-submit``."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.datasets import ALL_GROUPS, select_archives
from airshed.functions.units import Unit
from airshed.jobs import get_all_jobs, get_job_description, writes_files
from airshed.operators.geography import (
    EXTENDED,
    GRAPHS,
    neighborhood_members,
    region_codes,
)
from airshed.operators.layouts import AMET_LOCATIONS, AMET_VALUES, LAYOUTS
from airshed.operators.objectives import (
    get_header_fields,
    get_first_objectives,
    normalize_field_order,
)
from airshed.periods import Period
from airshed.plans.exports.selected import (
    ExportSettings,
    export_archives,
    export_csv_files,
)
from airshed.plans.loading.input_tables import write_input_tables
from airshed.session import build_session
from airshed.sinks.commits import CommitLog
from airshed.sinks.extracted_files import ExtractedFiles
from airshed.sinks.manifest import current_manifest, output_files
from airshed.sinks.observation_store import ObservationStore
from airshed.sources import us_defaults
from airshed.sources.archives import read_first_member_lines, read_zip_files
from airshed.sources.lookup_files import LookupFiles
from airshed.sources.text_files import renumber_lines, read_lines


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except ValueError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airshed", description="Prepare air-quality monitor data with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs)
    run = add_command("run", _run_job)
    run.add_argument("job")
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument(
        "--out",
        help="where to keep the job's files or its result; without it a sample is shown",
    )
    outputs = add_command("outputs", _list_outputs)
    outputs.add_argument("--out", required=True, help="the folder that was exported to")
    outputs.add_argument(
        "name", nargs="?", help="an output's name, to print the paths of its files"
    )

    export = add_command("export", _export)
    ingest = add_command("ingest", _ingest)
    extract = add_command("extract", _extract)
    source = export.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", nargs="+", help="CSV files or folders of them")
    for command in (source, ingest, extract):
        command.add_argument(
            "--archives",
            required=command is not source,
            help="a folder of zip archives",
        )
    for command in (export, ingest, extract):
        command.add_argument("--out", required=True)
        command.add_argument(
            "--period", choices=list(Period), required=command is export
        )
        command.add_argument(
            "--groups",
            nargs="+",
            default=[ALL_GROUPS],
            help="the pollutant groups to open",
        )
        command.add_argument("--years", nargs="+", type=int)
    ingest.add_argument(
        "--refresh",
        action="store_true",
        help="let changed archives replace their earlier rows",
    )
    ingest.add_argument(
        "--tables", help="also write a folder of tables here, for 'run --data'"
    )
    export.add_argument("--pollutants", nargs="+", required=True, metavar="CODE=LABEL")
    region = export.add_mutually_exclusive_group()
    region.add_argument("--states", nargs="+", metavar="FIPS")
    region.add_argument(
        "--around", metavar="FIPS", help="a state, to be exported with its neighbours"
    )
    export.add_argument("--neighbors", choices=GRAPHS, default=EXTENDED)
    export.add_argument("--counties", nargs="+", metavar="FIPS")
    export.add_argument("--unit", choices=list(Unit), default=Unit.UG_M3)
    amet_layouts = [AMET_VALUES.name, AMET_LOCATIONS.name]
    export.add_argument(
        "--layouts",
        nargs="+",
        choices=LAYOUTS,
        default=amet_layouts,
        metavar="LAYOUT",
        help="%(choices)s",
    )
    for command in (export, ingest):
        command.add_argument(
            "--monitors",
            help="the metadata file with monitor objectives, as text or zipped",
        )
        command.add_argument(
            "--state-file",
            help="your own states: CSV lines of abbreviation, FIPS code and name",
        )
        command.add_argument(
            "--neighbor-files",
            nargs="+",
            default=[],
            metavar="LIST=FILE",
            help="your own extended or strict neighbour lists: lines of a state and its neighbours, with commas",
        )
    export.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad unit or time instead of setting it aside",
    )
    export.add_argument(
        "--legacy", action="store_true", help="reproduce the defects of earlier files"
    )
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in get_all_jobs().items():
        print(f"{name:33}{get_job_description(job)}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of tables."""
    if (job := get_all_jobs().get(options.job)) is None:
        raise ValueError(f"There is no job {options.job!r}; 'airshed jobs' lists them")
    spark = build_session()
    if options.out is None:
        job(spark, options.data).show(truncate=False)
    elif writes_files(job):
        job(spark, options.data, out_dir=options.out)
        print(options.out)
    else:
        with CommitLog(spark, options.out).new() as commit_dir:
            job(spark, options.data).write.parquet(commit_dir)
        print(commit_dir)


def _export(options: argparse.Namespace) -> None:
    """Export chosen pollutants and places from zip archives or CSV files."""
    spark = build_session()
    states = options.states
    if options.around is not None:
        lookups = _get_lookup_files(options)
        members_df = neighborhood_members(
            lookups.states(spark), lookups.adjacency_lines(spark)
        )
        states = region_codes(members_df, options.around, options.neighbors)
    settings = ExportSettings(
        labels=_parse_key_value_pairs(options.pollutants),
        period=options.period,
        groups=options.groups,
        years=options.years,
        states=states,
        counties=options.counties,
        unit=options.unit,
        layouts=[LAYOUTS[name] for name in dict.fromkeys(options.layouts)],
        legacy=options.legacy,
        strict=options.strict,
    )
    catalog = us_defaults.catalog(spark)
    objectives_df = (
        get_first_objectives(_read_monitor_lines(spark, options.monitors))
        if options.monitors
        else None
    )
    if options.archives:
        export = export_archives(
            read_zip_files(spark, options.archives),
            catalog,
            settings,
            options.out,
            objectives_df,
        )
    else:
        export = export_csv_files(
            spark, options.csv, catalog, settings, options.out, objectives_df
        )
    for output in sorted(
        export.manifest()
        .filter("n_rows = 0")
        .select("label", "layout", "year")
        .collect()
    ):
        print(
            f"No readings for {output.layout} of {output.label} in {output.year or 'any year'}",
            file=sys.stderr,
        )
    print(export.folder)


def _list_outputs(options: argparse.Namespace) -> None:
    """List the outputs of the current export run with their numbers of lines, or the files of one output."""
    spark = build_session()
    if options.name:
        lines = output_files(spark, options.out, options.name)
    else:
        display_name = F.coalesce(
            "output_name",
            F.format_string("%s/%s (%s)", "time_average", "label", "layout"),
        )
        outputs = (
            current_manifest(spark, options.out)
            .select(display_name, "n_rows")
            .collect()
        )
        lines = [f"{name}\t{n_rows}" for name, n_rows in sorted(outputs)]
    for line in lines:
        print(line)


def _ingest(options: argparse.Namespace) -> None:
    """Load new zip archives into typed tables."""
    if not options.tables and (
        options.monitors or options.state_file or options.neighbor_files
    ):
        raise ValueError(
            "Metadata and lookup files go into a folder of tables, so give --tables too"
        )
    spark = build_session()
    lookups = _get_lookup_files(options)
    store = ObservationStore(spark, options.out)
    (store.refresh if options.refresh else store.load)(
        _read_selected_archives(spark, options)
    )
    totals = (
        F.sum(column).alias(column) for column in ("rows_loaded", "lines_rejected")
    )
    store.load_report().agg(F.count("*").alias("archives"), *totals).show()
    if options.tables:
        lines_df = (
            renumber_lines(_read_monitor_lines(spark, options.monitors), "file_path")
            if options.monitors
            else None
        )
        print(write_input_tables(spark, store, options.tables, lines_df, lookups))


def _extract(options: argparse.Namespace) -> None:
    """Unpack new zip archives into CSV files."""
    spark = build_session()
    files = ExtractedFiles(spark, options.out)
    files.extract(_read_selected_archives(spark, options))
    print(files.csv_dir)


def _read_selected_archives(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    return select_archives(
        read_zip_files(spark, options.archives),
        options.period,
        options.groups,
        options.years,
    )


def _read_monitor_lines(spark: SparkSession, path: str) -> DataFrame:
    lines_df = (
        read_first_member_lines(read_zip_files(spark, path))
        if path.endswith(".zip")
        else read_lines(spark, path)
    )
    return normalize_field_order(lines_df, get_header_fields(lines_df))


def _get_lookup_files(options: argparse.Namespace) -> LookupFiles:
    return LookupFiles(
        options.state_file, _parse_key_value_pairs(options.neighbor_files)
    )


def _parse_key_value_pairs(arguments: Sequence[str]) -> dict[str, str]:
    return dict(argument.partition("=")[::2] for argument in arguments)
