"""Run analytics jobs on police incident records."""

import argparse
import inspect
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from blotter.ingest.checked import validate_and_load
from blotter.ingest.convert import convert_files
from blotter.ingest.inference import infer_schemas
from blotter.jobs import JOBS
from blotter.plans.converted import LOOKUPS, convert_and_report
from blotter.plans.resumable import REPORTS, run_reports
from blotter.plans.sql_steps import run_sql_steps
from blotter.reports.busiest_months import busiest_months_from_files
from blotter.reports.day_parts import day_parts_from_files
from blotter.reports.descent_by_income import descent_by_income_from_files
from blotter.reports.station_distance import distance_by_division_from_files
from blotter.schemas import INCIDENT_SCHEMA
from blotter.session import build_session
from blotter.sources.line_archive import archive_files
from blotter.sources.readers import read_named_tables
from blotter.sources.tables import SCHEMAS, table_path

# Maps each file-based report to its function and the CLI options that supply its input paths.
_REPORTS_FROM_FILES = {
    "busiest_months": (busiest_months_from_files, ["incidents"]),
    "day_parts": (day_parts_from_files, ["incidents"]),
    "descent_by_income": (
        descent_by_income_from_files,
        ["incidents", "geocodes", "incomes"],
    ),
    "station_distance": (distance_by_division_from_files, ["incidents", "stations"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return
    result = options.compute(build_session(options.master), options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return JOBS[options.job](spark, options.data_dir)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    report_fn, input_names = _REPORTS_FROM_FILES[options.report]
    return report_fn(
        spark,
        *(getattr(options, name) for name in input_names),
        file_format=options.format,
    )


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    input_paths = {name: table_path(options.data_dir, name) for name in SCHEMAS}
    return run_reports(spark, input_paths, options.output_dir, options.reports)


def _run_convert(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return convert_files(spark, options.file).groupBy("file_name").count()


def _run_overview(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lookup_paths = {name: getattr(options, name) for name in LOOKUPS}
    return convert_and_report(spark, options.files, lookup_paths, options.output_dir)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return validate_and_load(archive_files(spark, options.files), options.output_dir)


def _run_infer(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return infer_schemas(archive_files(spark, options.files)).orderBy(
        "file_name", "field_no"
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    tables = read_named_tables(
        spark, options.table, INCIDENT_SCHEMA if options.incidents else None
    )
    return run_sql_steps(
        spark, tables, [(path.stem, path.read_text()) for path in options.steps]
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, if not given to spark-submit")
    common.add_argument("--output", help="write the result to this new Parquet folder")
    common.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name all jobs")

    run = commands.add_parser(
        "run", parents=[common], help="run a job on a data folder"
    )
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.set_defaults(compute=_run_job)

    report = commands.add_parser(
        "report", help="run a standard report on CSV or Parquet files"
    )
    report_commands = report.add_subparsers(dest="report", required=True)
    for name, (_, input_names) in _REPORTS_FROM_FILES.items():
        subparser = report_commands.add_parser(name, parents=[common])
        subparser.add_argument("--format", choices=["csv", "parquet"], default="csv")
        for input_name in input_names:
            subparser.add_argument(
                f"--{input_name}", nargs="+", required=True, metavar="PATH"
            )
        subparser.set_defaults(compute=_run_report)

    publish = commands.add_parser(
        "publish", parents=[common], help="store the standard reports"
    )
    publish.add_argument("data_dir")
    publish.add_argument("output_dir", help="reports already finished here are skipped")
    publish.add_argument("--reports", nargs="+", choices=REPORTS, default=list(REPORTS))
    publish.set_defaults(compute=_run_publish)

    convert = commands.add_parser(
        "convert", parents=[common], help="convert incident CSV files"
    )
    convert.add_argument(
        "--file", nargs=2, action="append", required=True, metavar=("CSV", "PARQUET")
    )
    convert.set_defaults(compute=_run_convert)

    overview = commands.add_parser(
        "overview", parents=[common], help="convert, then all reports"
    )
    overview.add_argument("output_dir", help="gets one Parquet data set per CSV file")
    overview.add_argument("files", nargs="+")
    for lookup in LOOKUPS:
        overview.add_argument(
            f"--{lookup.replace('_', '-')}", required=True, metavar="PATH"
        )
    overview.set_defaults(compute=_run_overview)

    load = commands.add_parser(
        "load", parents=[common], help="load CSV files with a quarantine"
    )
    load.add_argument("output_dir")
    load.add_argument("files", nargs="+")
    load.set_defaults(compute=_load)

    infer = commands.add_parser(
        "infer", parents=[common], help="show the columns of CSV files"
    )
    infer.add_argument("files", nargs="+")
    infer.set_defaults(compute=_run_infer)

    sql = commands.add_parser(
        "sql", parents=[common], help="run SQL files as ordered steps"
    )
    sql.add_argument(
        "steps", nargs="+", type=Path, help="a file's stem is the name of its result"
    )
    sql.add_argument(
        "--table",
        "--parquet",
        "--csv",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help="Parquet or CSV; the paths of a repeated name are combined by column position",
    )
    sql.add_argument(
        "--incidents", action="store_true", help="read tables as incident records"
    )
    sql.set_defaults(compute=_run_sql)
    return parser
