"""Export all incidents to numbered CSV files in chronological order."""

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.dates import parse_date
from blotter.operators.ordered import with_global_row_number
from blotter.schemas import INCIDENT_SCHEMA, to_ddl
from blotter.settings import SHUFFLE_PARTITIONS
from blotter.sources.tables import load_incidents
from blotter.workspace import new_scratch_path

EXPORT_SCHEMA = {"row_no": "bigint", **INCIDENT_SCHEMA}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark pads part numbers to five digits, so more files than this would not sort by name.
_MAX_FILES = 100_000


def export_in_time_order(
    incidents: DataFrame, path: str, files: int | None = None
) -> None:
    """Write the incidents to a new directory, sorted by date, time and report number, nulls first.

    ``row_no`` is a 1-based global row number, and reading the files in name order preserves the
    sort order. ``files`` sets the number of output files; by default Spark chooses it.
    """
    if (files or SHUFFLE_PARTITIONS.value(incidents.sparkSession)) > _MAX_FILES:
        files = _MAX_FILES
    df = incidents.selectExpr("*", f"{parse_date()} AS occurred_on")
    numbered = with_global_row_number(
        df, ["occurred_on", "time_occ", "report_no"], "row_no", files
    )
    numbered.select(*EXPORT_SCHEMA).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=0
    ).csv(str(path))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``export_in_time_order``. Empty strings are read as null."""
    return (
        spark.read.schema(to_ddl(EXPORT_SCHEMA))
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(str(path))
    )


def export_incidents_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all incidents as sorted CSV files and read back their row numbers and sort keys."""
    path = new_scratch_path(spark, "export")
    export_in_time_order(load_incidents(spark, data_dir), path)
    return read_export(spark, path).selectExpr(
        "row_no", f"{parse_date()} AS occurred_on", "time_occ", "report_no"
    )
