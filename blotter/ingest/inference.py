"""Infer the column names and types of CSV files from a full scan of their records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import csv
from blotter.functions.text import (
    INFERRED_TYPES,
    normalize_column_name,
    narrowest_type_index,
)
from blotter.sources.line_archive import describe_files, with_headers
from blotter.sources.tables import load


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return one row per archived file and header field, with its name, type and empty-value count.

    Each file's schema is inferred independently, so the result exposes schema drift between files.
    """
    files = describe_files(lines)
    records = with_headers(lines, files).filter(
        f"raw_line != header AND NOT {csv.is_blank('raw_line')}"
    )
    field_stats = (
        _explode_fields(records, "raw_line")
        .selectExpr(
            "file_name", "field_no", f"{narrowest_type_index('value')} AS width"
        )
        .groupBy("file_name", "field_no")
        .agg(
            F.expr("max(width) AS width"),
            F.expr("count(width) AS filled"),
            F.expr("count(*) AS present"),
        )
    )
    # Every record has a first field, so the highest per-field count is the file's record count.
    record_count = "max(present) OVER (PARTITION BY file_name)"
    return (
        _explode_fields(files, "header")
        .join(field_stats, ["file_name", "field_no"], "left")
        .selectExpr(
            "file_name",
            "field_no",
            "value AS header_text",
            f"{normalize_column_name('value')} AS column_name",
            f"coalesce(get(array{INFERRED_TYPES}, width), 'string') AS inferred_type",
            f"coalesce({record_count}, 0) - coalesce(filled, 0) AS empty_values",
        )
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each CSV extract."""
    return infer_schemas(load(spark, data_dir, "incident_lines"))


def _explode_fields(df: DataFrame, line_column: str) -> DataFrame:
    fields = df.selectExpr(
        "file_name",
        f"posexplode({csv.split_raw_fields(line_column)}) AS (field_no, field)",
    )
    return fields.selectExpr(
        "file_name", "field_no", f"{csv.unquote_field('field')} AS value"
    )
