"""Run the four standard reports as a single resumable job."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter.concurrency import run_concurrently
from blotter.operators.rows import union_all, union_tagged
from blotter.reports import (
    busiest_months,
    day_parts,
    descent_by_income,
    station_distance,
)
from blotter.schemas import GEOCODE_SCHEMA
from blotter.sources.files import Location
from blotter.sources.readers import read_parquet
from blotter.sources.tables import SCHEMAS, table_path
from blotter.workspace import new_scratch_path

_ALL_PERIODS = ("incidents_2010s", "incidents_2020s")

# Marker file that Spark adds to an output directory after a successful write.
_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Report:
    """A report function, the source tables and columns for each argument, and its count column."""

    compute: Callable[..., DataFrame]
    arguments: Sequence[tuple[Sequence[str], Sequence[str]]]
    count_column: str


REPORTS = {
    "busiest_months": Report(
        busiest_months.find_busiest_months,
        [(_ALL_PERIODS, busiest_months.COLUMNS)],
        "crime_total",
    ),
    "day_parts": Report(
        day_parts.count_day_parts,
        [(_ALL_PERIODS, day_parts.COLUMNS)],
        "incidents_total",
    ),
    "descent_by_income": Report(
        descent_by_income.count_descent_by_income,
        [
            (["incidents_2010s"], descent_by_income.COLUMNS),
            (["geocodes"], list(GEOCODE_SCHEMA)),
            (["zip_incomes"], ["zip_code", "estimated_median_income"]),
        ],
        "total_victims",
    ),
    "station_distance": Report(
        station_distance.distance_by_division,
        [
            (_ALL_PERIODS, station_distance.COLUMNS),
            (["stations"], ["x", "y", "division", "prec"]),
        ],
        "incidents_total",
    ),
}


def run_reports(
    spark: SparkSession,
    input_paths: Mapping[str, str],
    output_dir: str,
    report_names: Sequence[str] = tuple(REPORTS),
) -> DataFrame:
    """Write each pending report to ``output_dir/<report>`` and summarise all requested reports.

    ``input_paths`` maps table names to Parquet paths. Input schemas are validated before anything
    is written. Each report is written as plain Parquet to a hidden staging directory and renamed
    on completion, so partial output is never mistaken for a finished report.
    """
    if unknown := set(report_names) - set(REPORTS):
        raise ValueError(
            f"unknown reports {sorted(unknown)}; choose from {list(REPORTS)}"
        )
    outputs = {name: Location(spark, f"{output_dir}/{name}") for name in report_names}
    pending = [
        name
        for name, output in outputs.items()
        if _SUCCESS_MARKER not in output.names()
    ]
    tables = _read_validated_inputs(
        spark, input_paths, [REPORTS[name] for name in pending]
    )

    def write_report(name: str) -> None:
        report = REPORTS[name]
        input_dfs = [
            union_all(tables[source].select(*columns) for source in sources)
            for sources, columns in report.arguments
        ]
        staging_dir = Location(spark, f"{output_dir}/_{name}-{uuid.uuid4().hex}")
        report.compute(*input_dfs).write.parquet(staging_dir.uri)
        outputs[name].publish(staging_dir)

    run_concurrently(spark, write_report, pending)
    summaries = {
        name: spark.read.parquet(output.uri).selectExpr(
            "count(*) AS result_rows",
            f"coalesce(sum({REPORTS[name].count_column}), 0) AS counted_total",
        )
        for name, output in outputs.items()
    }
    return union_tagged(summaries, "report")


def run_reports_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four standard reports to separate directories and return their summary counts."""
    input_paths = {name: table_path(data_dir, name) for name in SCHEMAS}
    return run_reports(spark, input_paths, new_scratch_path(spark, "reports"))


def _read_validated_inputs(
    spark: SparkSession, input_paths: Mapping[str, str], reports: Sequence[Report]
) -> dict[str, DataFrame]:
    required = {
        source
        for report in reports
        for sources, _ in report.arguments
        for source in sources
    }
    if missing := required - input_paths.keys():
        raise ValueError(f"no path given for {sorted(missing)}")
    return {
        source: read_parquet(spark, input_paths[source], SCHEMAS[source])
        for source in required
    }
