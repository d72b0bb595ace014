"""Report victim descent in the highest- and lowest-income ZIP codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.concurrency import run_concurrently
from blotter.functions.codes import descent_label
from blotter.functions.dates import is_valid_date
from blotter.operators.rows import sum_by
from blotter.postal.geocodes import ZipLookup
from blotter.postal.incomes import select_income_extremes, with_income
from blotter.schemas import GEOCODE_SCHEMA, INCIDENT_SCHEMA, ZIP_INCOME_SCHEMA
from blotter.sources.line_archive import restore_extracts
from blotter.sources.readers import Paths, read_csv, read_table
from blotter.sources.tables import load, table_path

COLUMNS = ("date_occ", "vict_descent", "lat", "lon")

# Reference year of the income table.
INCOME_YEAR = 2015


def count_descent_by_income(
    incidents: DataFrame,
    geocodes: DataFrame,
    incomes: DataFrame,
    year: int = INCOME_YEAR,
    k: int = 3,
) -> DataFrame:
    """Count a year's victims by descent in the ``k`` highest- and ``k`` lowest-income ZIP codes.

    Only ZIP codes with a victim in that year are ranked. A victim is counted once for each row of
    ``incomes`` that has a valid income for the ZIP code.
    """
    victims = incidents.filter(
        f"vict_descent IS NOT NULL AND substr(date_occ, 7, 4) = '{year:04d}' AND {is_valid_date()}"
    ).selectExpr("lat", "lon", f"{descent_label()} AS victim_descent")
    counts = with_income(
        ZipLookup(geocodes).count(victims, ["victim_descent"]), incomes
    )
    extremes = select_income_extremes(counts, k).selectExpr(
        "*", "incidents_total * income_rows AS total_victims"
    )
    totals = sum_by(extremes, ["income_group", "victim_descent"], "total_victims")
    return totals.orderBy("income_group", F.desc("total_victims"), "victim_descent")


def descent_by_income_from_files(
    spark: SparkSession,
    incident_paths: Paths,
    geocode_paths: Paths,
    income_paths: Paths,
    file_format: str = "parquet",
    year: int = INCOME_YEAR,
    k: int = 3,
) -> DataFrame:
    """Run the report on files in ``parquet`` or ``csv`` format."""
    inputs = [
        (incident_paths, INCIDENT_SCHEMA, file_format, COLUMNS),
        (geocode_paths, GEOCODE_SCHEMA, file_format),
        (income_paths, ZIP_INCOME_SCHEMA, file_format),
    ]
    tables = run_concurrently(spark, lambda source: read_table(spark, *source), inputs)
    return count_descent_by_income(*tables, year, k)


def descent_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count victims in 2015 by descent in the three highest- and three lowest-income ZIP codes."""
    paths = [
        table_path(data_dir, name)
        for name in ("incidents_2010s", "geocodes", "zip_incomes")
    ]
    return descent_by_income_from_files(spark, *paths)


def descent_by_income_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the descent report for 2015 on the raw CSV extracts, before ingestion."""
    return count_descent_by_income(
        read_csv(
            spark, restore_extracts(spark, data_dir).values(), INCIDENT_SCHEMA, COLUMNS
        ),
        load(spark, data_dir, "geocodes"),
        load(spark, data_dir, "zip_incomes"),
    )
