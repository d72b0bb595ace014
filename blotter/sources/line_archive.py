"""The line archive: source CSV files stored verbatim as ``file_name, line_no, raw_line`` rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.joins import lookup_join
from blotter.settings import SHUFFLE_PARTITIONS
from blotter.sources.readers import Paths, read_split_lines
from blotter.sources.tables import load
from blotter.workspace import checkpoint, new_scratch_path

_LINES_PER_PART = 50_000


def archive_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files as archive rows keyed by path and 1-based line number, without a shuffle."""
    lines = read_split_lines(spark, paths).withColumn(
        "id", F.monotonically_increasing_id()
    )
    lines = checkpoint(lines)
    lines_before = "sum(count(*)) OVER (PARTITION BY file ORDER BY split) - count(*)"
    offsets = lines.groupBy("file", "split").agg(
        F.expr(f"{lines_before} - min(id) + 1 AS shift")
    )
    return lookup_join(lines, checkpoint(offsets), ["file", "split"]).selectExpr(
        "file AS file_name", "id + shift AS line_no", "raw_line"
    )


def describe_files(lines: DataFrame) -> DataFrame:
    """Return one row per archived file with its ``header``, ``header_no`` and ``lines_total``."""
    files = lines.groupBy("file_name").agg(
        F.expr("min_by(raw_line, line_no) AS header"),
        F.expr("min(line_no) AS header_no"),
        F.expr("count(*) AS lines_total"),
    )
    return checkpoint(files)


def with_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add each line's ``header`` from the result of ``describe_files``."""
    return lookup_join(lines, files.select("file_name", "header"), ["file_name"])


def restore_files(lines: DataFrame, output_dir: str) -> dict[str, str]:
    """Write the archived files back as CSV under a new ``output_dir``; return each file's path.

    Large files are written by multiple tasks. As in Spark's CSV output, each path is a directory of
    part files, and every part starts with the file's header.
    """
    max_parts = SHUFFLE_PARTITIONS.value(lines.sparkSession)
    files = describe_files(lines).selectExpr(
        "*",
        "concat('f', md5(file_name)) AS file_id",
        f"least(ceil(lines_total / {_LINES_PER_PART}), {max_parts}) AS parts",
    )
    headers = files.selectExpr(
        "file_id",
        "explode(sequence(0, parts - 1)) AS part",
        "header_no AS line_no",
        "header",
    )
    data_lines = (
        lookup_join(lines, files.drop("header"), ["file_name"])
        .filter("line_no > header_no")
        .selectExpr(
            "file_id", "pmod(xxhash64(line_no), parts) AS part", "line_no", "raw_line"
        )
    )
    (
        data_lines.union(headers)
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "line_no")
        .select("file_id", "raw_line")
        .write.partitionBy("file_id")
        .option("maxRecordsPerFile", 0)
        .text(output_dir, lineSep="\r\n")
    )
    # Safe to collect: one row per file, like the file listing Spark keeps for any read.
    listing = files.select("file_name", "file_id").collect()
    return {
        name: f"{output_dir}/file_id={file_id}" for name, file_id in sorted(listing)
    }


def restore_extracts(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Restore the archived incident extracts from ``data_dir`` into the shared workspace."""
    return restore_files(
        load(spark, data_dir, "incident_lines"), new_scratch_path(spark, "extracts")
    )
