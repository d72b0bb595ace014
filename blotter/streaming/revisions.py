"""Streaming jobs for the revision feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from blotter.functions.dates import parse_date_unchecked, is_valid_date, to_utc_date
from blotter.operators.joins import shuffle_join
from blotter.revisions.merge import (
    apply_revisions,
    read_current_incidents,
    get_current_table,
    get_or_create_current_table,
)
from blotter.schemas import to_ddl
from blotter.sources.snapshots import Batch, SnapshotTable
from blotter.sources.tables import load
from blotter.streaming.arrivals import (
    make_batch_key_filter,
    run_until_caught_up,
    record_batch,
    replay_as_stream,
)
from blotter.streaming.sinks import append_missing, update_table
from blotter.workspace import new_scratch_path

EARLY_REVISION_SCHEMA = {
    "revision_id": "bigint",
    "reported_on": "date",
    "report_no": "bigint",
    "change_kind": "string",
    "days_after": "int",
}


def track_revisions(
    revisions: DataFrame, path: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Merge each batch of revisions into a table created by ``get_or_create_current_table``."""

    def merge_batch(table: SnapshotTable, batch_df: DataFrame, batch: Batch) -> None:
        apply_revisions(get_current_table(table.spark, table.path), batch_df, batch)

    return update_table(revisions, path, checkpoint_dir, merge_batch)


def track_early_revisions(
    incidents: DataFrame,
    revisions: DataFrame,
    path: str,
    checkpoint_dir: str,
    max_days: int = 30,
) -> DataStreamWriter:
    """Append revisions published 0 to ``max_days`` UTC days after their report date, exactly once.

    Either side of the join may arrive first. Both are stored in the checkpoint, each batch is joined
    against the full history, and only matches not already in the table are appended.
    """
    reports = incidents.filter(is_valid_date("date_rptd")).selectExpr(
        "report_no", f"{parse_date_unchecked('date_rptd')} AS reported_on"
    )
    changes = revisions.selectExpr(
        "revision_id",
        "report_no",
        "change_kind",
        f"{to_utc_date('published_at')} AS published_on",
    )

    def append_matches(batch_df: DataFrame, batch_id: int) -> None:
        history = record_batch(batch_df, batch_id, checkpoint_dir)
        key_filter = make_batch_key_filter(history, "report_no")
        append_missing(
            _find_new_matches(key_filter(history), max_days), path, key_filter
        )

    writer = reports.unionByName(
        changes, allowMissingColumns=True
    ).writeStream.foreachBatch(append_matches)
    return writer.option("checkpointLocation", str(checkpoint_dir))


def stream_apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the revision feed into the current period's table and return the updated incidents."""
    scratch_dir = new_scratch_path(spark, "revised")
    get_or_create_current_table(
        load(spark, data_dir, "incidents_2020s"), f"{scratch_dir}/table"
    )
    revisions = replay_as_stream(
        load(spark, data_dir, "incident_revisions"), f"{scratch_dir}/arrivals"
    )
    run_until_caught_up(
        track_revisions(revisions, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint")
    )
    return read_current_incidents(get_current_table(spark, f"{scratch_dir}/table"))


def stream_early_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay incidents and revisions, and return reports revised or withdrawn within 30 days."""
    scratch_dir = new_scratch_path(spark, "early-revisions")
    reports = load(spark, data_dir, "incidents_2020s").select("report_no", "date_rptd")
    changes = load(spark, data_dir, "incident_revisions").select(
        "revision_id", "published_at", "change_kind", "report_no"
    )
    streams = replay_as_stream(reports, f"{scratch_dir}/incidents"), replay_as_stream(
        changes, f"{scratch_dir}/revisions"
    )
    writer = track_early_revisions(
        *streams, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    )
    run_until_caught_up(writer)
    return spark.read.schema(to_ddl(EARLY_REVISION_SCHEMA)).parquet(
        f"{scratch_dir}/table"
    )


def _find_new_matches(history: DataFrame, max_days: int) -> DataFrame:
    """Return the report-revision matches where at least one side has ``is_new`` set.

    The join key includes a time bucket as well as the report number, so a revision is only compared
    with reports from nearby dates. This also spreads a heavily revised report over several tasks.
    """
    bucket_days = max_days + 1
    buckets = f"""sequence(floor(unix_date(reported_on) / {bucket_days}),
                             floor((unix_date(reported_on) + {max_days}) / {bucket_days}))"""
    reports = history.filter("reported_on IS NOT NULL").selectExpr(
        "report_no",
        "reported_on",
        "is_new AS is_new_filing",
        f"explode({buckets}) AS stretch_no",
    )
    changes = history.filter("published_on IS NOT NULL").selectExpr(
        "* EXCEPT (reported_on)",
        f"floor(unix_date(published_on) / {bucket_days}) AS stretch_no",
    )
    days_after = "datediff(published_on, reported_on)"
    is_match = f"(is_new OR is_new_filing) AND {days_after} >= 0 AND {days_after} <= {max_days}"
    matches = shuffle_join(
        changes, reports, ["report_no", "stretch_no"], condition=is_match
    )
    return matches.selectExpr("*", f"{days_after} AS days_after").select(
        *EARLY_REVISION_SCHEMA
    )
