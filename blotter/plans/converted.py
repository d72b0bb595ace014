"""Convert CSV extracts to Parquet once, then run all four standard reports on the output."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from blotter.ingest.convert import convert_files
from blotter.operators.rows import union_tagged
from blotter.reports.busiest_months import find_busiest_months
from blotter.reports.day_parts import count_day_parts
from blotter.reports.descent_by_income import count_descent_by_income
from blotter.reports.station_distance import distance_by_division
from blotter.schemas import INCIDENT_SCHEMA
from blotter.sources.line_archive import restore_extracts
from blotter.sources.readers import Paths, read_named_tables, read_parquet
from blotter.sources.tables import SCHEMAS, table_path
from blotter.workspace import new_scratch_path

LOOKUPS = ("geocodes", "zip_incomes", "stations")

_COLUMNS = (
    "report",
    "section",
    "label",
    "counted_total",
    "ranking",
    "average_distance",
)


def convert_and_report(
    spark: SparkSession,
    csv_paths: Iterable[str],
    lookup_paths: Mapping[str, str],
    output_dir: str,
) -> DataFrame:
    """Convert CSVs to Parquet at ``output_dir/extract_<index>`` and return the report overview."""
    sources_by_target = {
        f"{output_dir}/extract_{i}": path for i, path in enumerate(csv_paths)
    }
    convert_files(spark, [(path, target) for target, path in sources_by_target.items()])
    return build_report_overview(spark, sources_by_target, lookup_paths)


def build_report_overview(
    spark: SparkSession, paths: Paths, lookup_paths: Mapping[str, str]
) -> DataFrame:
    """Run all four reports on the given Parquet datasets and union the results.

    ``lookup_paths`` maps each table in ``LOOKUPS`` to a Parquet or CSV path. In the result,
    ``section`` is the year or income group, and ``label`` is the month, part of day, descent or
    division being counted.
    """
    incidents = read_parquet(spark, paths, INCIDENT_SCHEMA)
    geocodes, incomes, stations = (
        read_named_tables(spark, [(name, lookup_paths[name])], SCHEMAS[name])[name]
        for name in LOOKUPS
    )
    reports = {
        "busiest_months": find_busiest_months(incidents).selectExpr(
            "year", "month", "crime_total", "ranking", "NULL"
        ),
        "day_parts": count_day_parts(incidents).selectExpr(
            "NULL", "day_part", "incidents_total", "NULL", "NULL"
        ),
        "descent_by_income": count_descent_by_income(
            incidents, geocodes, incomes
        ).selectExpr("income_group", "victim_descent", "total_victims", "NULL", "NULL"),
        "station_distance": distance_by_division(incidents, stations).selectExpr(
            "NULL", "division", "incidents_total", "NULL", "average_distance"
        ),
    }
    return union_tagged(reports).toDF(*_COLUMNS)


def convert_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV extracts in ``data_dir`` to Parquet and run the four standard reports."""
    lookup_paths = {name: table_path(data_dir, name) for name in LOOKUPS}
    csv_paths = restore_extracts(spark, data_dir).values()
    return convert_and_report(
        spark, csv_paths, lookup_paths, new_scratch_path(spark, "converted")
    )
