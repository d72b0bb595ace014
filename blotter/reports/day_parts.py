"""Report incident counts by part of day for a given premises type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import ROADWAY_PREMISES, day_part
from blotter.operators.rows import count_by
from blotter.schemas import INCIDENT_SCHEMA
from blotter.sources.line_archive import restore_extracts
from blotter.sources.readers import Paths, read_table
from blotter.sources.tables import period_paths

COLUMNS = ("time_occ", "premis_cd")


def count_day_parts(
    incidents: DataFrame, premises: int = ROADWAY_PREMISES
) -> DataFrame:
    """Count incidents for a premises code by part of day, sorted by descending count."""
    counts = count_by(
        incidents.filter(f"premis_cd = {premises:d}"), [f"{day_part()} AS day_part"]
    )
    return counts.orderBy(F.desc("incidents_total"), "day_part")


def day_parts_from_files(
    spark: SparkSession,
    paths: Paths,
    file_format: str = "parquet",
    premises: int = ROADWAY_PREMISES,
) -> DataFrame:
    """Run the report on incident files in ``parquet`` or ``csv`` format."""
    return count_day_parts(
        read_table(spark, paths, INCIDENT_SCHEMA, file_format, COLUMNS), premises
    )


def day_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count roadway incidents in the period files by part of day."""
    return day_parts_from_files(spark, period_paths(data_dir))


def day_parts_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count roadway incidents in the raw CSV extracts by part of day."""
    return day_parts_from_files(
        spark, restore_extracts(spark, data_dir).values(), "csv"
    )
