"""Exactly-once streaming ingestion of CSV lines into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from blotter.functions import csv
from blotter.functions.text import parse_as_type
from blotter.schemas import INCIDENT_SCHEMA, to_ddl
from blotter.sources.readers import parse_records
from blotter.sources.tables import load
from blotter.streaming.arrivals import run_until_caught_up, replay_as_stream
from blotter.streaming.sinks import append_files
from blotter.workspace import new_scratch_path

RECORD_SCHEMA = {"file_name": "string", "line_no": "bigint", **INCIDENT_SCHEMA}


def load_lines(
    lines: DataFrame, records_path: str, rejects_path: str, checkpoint_dir: str
) -> list[DataStreamWriter]:
    """Return two writers: one appends valid records to a Parquet table, one quarantines the rest.

    A valid record has an even number of quotes, one field per incident column, and a report number.
    Headers and blank lines fail this check, so lines are independent and no state is needed.
    """
    is_valid_record = f"""
        CASE WHEN {parse_as_type(csv.field_at("raw_line", 0), "bigint")} IS NULL THEN false
             WHEN {csv.is_well_formed("raw_line", INCIDENT_SCHEMA)} THEN true
             WHEN {csv.has_odd_quotes("raw_line")} THEN false
             ELSE size({csv.split_raw_fields("raw_line")}) = {len(INCIDENT_SCHEMA)} END"""
    records = parse_records(lines.filter(is_valid_record), INCIDENT_SCHEMA)
    rejects = lines.filter(f"NOT {is_valid_record}")
    return [
        append_files(records, records_path, f"{checkpoint_dir}/records"),
        append_files(rejects, rejects_path, f"{checkpoint_dir}/rejects"),
    ]


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived CSV lines as a stream and return the parsed records."""
    scratch_dir = new_scratch_path(spark, "lines")
    lines = replay_as_stream(
        load(spark, data_dir, "incident_lines"), f"{scratch_dir}/arrivals"
    )
    run_until_caught_up(
        *load_lines(
            lines,
            f"{scratch_dir}/records",
            f"{scratch_dir}/rejects",
            f"{scratch_dir}/checkpoint",
        )
    )
    return spark.read.schema(to_ddl(RECORD_SCHEMA)).parquet(f"{scratch_dir}/records")
