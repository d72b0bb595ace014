"""Load input tables from the data directory, which has one Parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from blotter import schemas
from blotter.sources.readers import read_parquet

PERIODS = ("2010s", "2020s")

SCHEMAS = {
    "incidents_2010s": schemas.INCIDENT_SCHEMA,
    "incidents_2020s": schemas.INCIDENT_SCHEMA,
    "incident_lines": schemas.LINE_SCHEMA,
    "incident_revisions": schemas.REVISION_SCHEMA,
    "geocodes": schemas.GEOCODE_SCHEMA,
    "zip_incomes": schemas.ZIP_INCOME_SCHEMA,
    "stations": schemas.STATION_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def period_paths(data_dir: str) -> list[str]:
    """Return the incident file paths, oldest period first."""
    return [table_path(data_dir, f"incidents_{period}") for period in PERIODS]


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table with its declared schema, matching columns by position."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incidents from all periods as one table, keeping duplicates."""
    return read_parquet(spark, period_paths(data_dir), schemas.INCIDENT_SCHEMA)


def load_periods(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load each period's incidents, keyed by period name."""
    return {period: load(spark, data_dir, f"incidents_{period}") for period in PERIODS}
