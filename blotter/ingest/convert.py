"""Convert CSV files to typed Parquet datasets, one dataset per file."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.concurrency import run_concurrently
from blotter.schemas import INCIDENT_SCHEMA, Schema, to_ddl
from blotter.sources.files import Location
from blotter.sources.line_archive import restore_extracts
from blotter.sources.readers import read_csv
from blotter.workspace import new_scratch_path


class ConversionSpec(NamedTuple):
    """Source CSV path, target Parquet path and file name to record (defaults to the source's)."""

    source: str
    target: str
    file_name: str | None = None


def convert_files(
    spark: SparkSession,
    conversions: Iterable[ConversionSpec | tuple[str, str]],
    schema: Schema = INCIDENT_SCHEMA,
) -> DataFrame:
    """Convert each CSV file to its own Parquet dataset and return all written rows.

    Each row gets a ``file_name`` column, which is returned first but stored last so that the
    datasets can still be read by column position. Nothing is written if any target already exists.
    """
    conversions = [ConversionSpec(*conversion) for conversion in conversions]
    targets = [str(conversion.target) for conversion in conversions]
    if len(set(targets)) < len(targets):
        raise ValueError("every CSV file needs a target of its own")
    if existing := [target for target in targets if Location(spark, target).exists()]:
        raise FileExistsError(f"refusing to overwrite {', '.join(existing)}")

    def convert(conversion: ConversionSpec) -> None:
        source, target, file_name = conversion
        if file_name is None:
            file_name = str(source).rstrip("/").rpartition("/")[2]
        records = read_csv(spark, source, schema)
        records.withColumn("file_name", F.lit(file_name)).write.parquet(str(target))

    run_concurrently(spark, convert, conversions)
    return spark.read.schema(to_ddl({"file_name": "string", **schema})).parquet(
        *targets
    )


def convert_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each CSV extract to its own typed Parquet dataset and read the results back."""
    output_dir = new_scratch_path(spark, "converted")
    conversions = [
        ConversionSpec(source, f"{output_dir}/extract_{index}", file_name)
        for index, (file_name, source) in enumerate(
            restore_extracts(spark, data_dir).items()
        )
    ]
    return convert_files(spark, conversions)
