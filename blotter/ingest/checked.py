"""Validate and load raw CSV lines, quarantining malformed ones and accounting for every line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.concurrency import run_concurrently
from blotter.functions import csv
from blotter.functions.dates import matches_date_pattern
from blotter.schemas import INCIDENT_SCHEMA, LINE_SCHEMA
from blotter.sources.line_archive import describe_files, with_headers
from blotter.sources.readers import parse_records
from blotter.sources.snapshots import SnapshotTable
from blotter.sources.tables import load
from blotter.workspace import checkpoint, new_scratch_path


def validate_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Label each archived line with the first ``verdict`` that applies to it.

    The verdicts are ``header``, ``blank``, ``bad_quotes`` (odd number of quotes), ``bad_width``
    (wrong field count), ``bad_number`` (missing report number, or an invalid value in a numeric
    column), ``bad_date`` and ``accepted``. ``files`` is the output of ``describe_files``.
    """
    format_verdict = f"""
        CASE WHEN raw_line = header THEN 'header'
             WHEN {csv.is_well_formed("raw_line", INCIDENT_SCHEMA)} THEN NULL
             WHEN {csv.is_blank("raw_line")} THEN 'blank'
             WHEN {csv.has_odd_quotes("raw_line")} THEN 'bad_quotes'
             WHEN size({csv.split_raw_fields("raw_line")}) != {len(INCIDENT_SCHEMA)} THEN 'bad_width'
             WHEN {csv.has_invalid_number("raw_line", INCIDENT_SCHEMA)} THEN 'bad_number' END"""
    report_no, date_occ = (
        csv.field_at("raw_line", list(INCIDENT_SCHEMA).index(name))
        for name in ("report_no", "date_occ")
    )
    content_verdict = f"""
        CASE WHEN {report_no} = '' THEN 'bad_number'
             WHEN {matches_date_pattern(date_occ)} THEN 'accepted'
             ELSE 'bad_date' END"""
    return with_headers(lines, files).selectExpr(
        *LINE_SCHEMA, f"coalesce({format_verdict}, {content_verdict}) AS verdict"
    )


def validate_and_load(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load complete archived files into three ``SnapshotTable`` outputs and return the ``ledger``.

    ``accepted`` holds the typed records, ``quarantine`` the raw rejected lines, and ``ledger`` the
    line counts per file and verdict. All three are partitioned by file. Reloading a file overwrites
    its partitions, so reruns are idempotent and a corrected file clears its quarantined lines.
    """
    spark = lines.sparkSession
    accepted, quarantine, ledger = (
        SnapshotTable(spark, f"{output_dir}/{name}", partition_by="xxhash64(file_name)")
        for name in ("accepted", "quarantine", "ledger")
    )
    files = describe_files(lines)
    partitions = ledger.partitions_of(files)
    validated = checkpoint(validate_lines(lines, files))
    outputs = {
        accepted: parse_records(
            validated.filter("verdict = 'accepted'").select(*LINE_SCHEMA),
            INCIDENT_SCHEMA,
        ),
        quarantine: validated.filter("startswith(verdict, 'bad_')"),
        ledger: validated.groupBy("file_name", "verdict").agg(
            F.expr("count(*) AS lines_total"), F.expr("min(line_no) AS first_line_no")
        ),
    }
    run_concurrently(
        spark,
        lambda table: table.replace_partitions(outputs[table], partitions),
        outputs,
    )
    return ledger.read()


def ingest_lines_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV extracts, quarantine invalid lines and return line counts by file and verdict."""
    return validate_and_load(
        load(spark, data_dir, "incident_lines"), new_scratch_path(spark, "loaded")
    )
