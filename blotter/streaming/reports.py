"""The standard reports and counts, updated incrementally as incidents arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from blotter.functions.codes import ROADWAY_PREMISES, day_part, is_firearm
from blotter.functions.dates import parse_year_month
from blotter.operators.rows import count_by, filter_valid_dates
from blotter.postal.geocodes import ZipLookup
from blotter.reports import busiest_months, station_distance
from blotter.schemas import POINT_COLUMNS
from blotter.sources.snapshots import Batch, SnapshotTable
from blotter.sources.tables import load
from blotter.streaming.arrivals import (
    make_batch_key_filter,
    run_until_caught_up,
    deduplicate_new_rows,
    record_batch,
    replay_incidents,
)
from blotter.streaming.sinks import add_counts, publish_result, update_table
from blotter.workspace import new_scratch_path


def track_busiest_months(
    incidents: DataFrame, path: str, checkpoint_dir: str, k: int = 3
) -> DataStreamWriter:
    """Publish each year's busiest months after every batch. The state is one count per month."""
    counts = count_by(incidents, [f"{parse_year_month()} AS year_month"], "crime_total")
    return publish_result(
        counts, path, checkpoint_dir, lambda df: busiest_months.rank_months(df, k)
    )


def track_station_distance(
    incidents: DataFrame, stations: DataFrame, path: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Publish each division's firearm count and mean distance after every batch.

    The state is each division's unrounded sum and counts.
    """
    totals = station_distance.aggregate_by_division(incidents, stations)
    return publish_result(totals, path, checkpoint_dir, lambda df: df)


def track_day_parts(
    incidents: DataFrame,
    path: str,
    checkpoint_dir: str,
    premises_code: int = ROADWAY_PREMISES,
) -> DataStreamWriter:
    """Maintain distinct report counts per date and part of day for one premises code.

    Every report is retained in the checkpoint so duplicates are detected however late they arrive.
    """
    group_keys = ["occurred_on", "day_part"]
    reports = filter_valid_dates(
        incidents.filter(f"premis_cd = {premises_code:d}")
    ).selectExpr("occurred_on", f"{day_part()} AS day_part", "report_no")

    def merge_batch(table: SnapshotTable, batch_df: DataFrame, batch: Batch) -> None:
        history = record_batch(batch_df, batch[1], checkpoint_dir)
        new_reports = deduplicate_new_rows(
            history.transform(make_batch_key_filter(history, "occurred_on"))
        )
        add_counts(
            table, count_by(new_reports, group_keys, "reports_total"), batch, group_keys
        )

    return update_table(reports, path, checkpoint_dir, merge_batch, "year(occurred_on)")


def track_zip_counts(
    incidents: DataFrame,
    geocodes: DataFrame,
    path: str,
    checkpoint_dir: str,
    weeks: int = 4,
) -> DataStreamWriter:
    """Maintain incident counts per ZIP code over sliding windows of ``weeks`` weeks.

    A window starts every Monday. Counts are additive, so the output table is the only state. Each
    batch is pre-aggregated by week, and only those counts are exploded into their windows.
    """
    group_keys = ["zip_code", "period_start"]
    zip_lookup = ZipLookup(geocodes, reused=True)

    def merge_batch(table: SnapshotTable, batch_df: DataFrame, batch: Batch) -> None:
        facts = filter_valid_dates(batch_df).selectExpr(
            *POINT_COLUMNS,
            "date_sub(occurred_on, weekday(occurred_on)) AS monday",
            f"{is_firearm()} AS is_firearm",
        )
        window_counts = (
            zip_lookup.count(facts, ["monday", "is_firearm"])
            .selectExpr("*", f"explode(sequence(0, {weeks - 1})) AS weeks_back")
            .selectExpr(
                "zip_code",
                "date_sub(monday, 7 * weeks_back) AS period_start",
                "incidents_total",
                "IF(is_firearm, incidents_total, 0) AS firearm_total",
            )
        )
        add_counts(table, window_counts, batch, group_keys)

    return update_table(
        incidents, path, checkpoint_dir, merge_batch, "year(period_start)"
    )


def stream_busiest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the incidents and return each year's three busiest months."""
    scratch_dir = new_scratch_path(spark, "busiest-months")
    incidents = replay_incidents(spark, data_dir, busiest_months.COLUMNS, scratch_dir)
    writer = track_busiest_months(
        incidents, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    )
    run_until_caught_up(writer)
    return SnapshotTable(spark, f"{scratch_dir}/table").read()


def stream_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the incidents and return each division's firearm count and mean station distance."""
    scratch_dir = new_scratch_path(spark, "station-distance")
    incidents = replay_incidents(spark, data_dir, station_distance.COLUMNS, scratch_dir)
    stations = load(spark, data_dir, "stations")
    writer = track_station_distance(
        incidents, stations, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    )
    run_until_caught_up(writer)
    return SnapshotTable(spark, f"{scratch_dir}/table").read()


def stream_day_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the incidents and return daily counts of distinct roadway reports by part of day."""
    scratch_dir = new_scratch_path(spark, "day-parts")
    columns = ["report_no", "date_occ", "time_occ", "premis_cd"]
    incidents = replay_incidents(spark, data_dir, columns, scratch_dir)
    writer = track_day_parts(
        incidents, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    )
    run_until_caught_up(writer)
    return SnapshotTable(spark, f"{scratch_dir}/table").read()


def stream_sliding_zip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the incidents and return counts per ZIP code over four-week windows sliding weekly."""
    scratch_dir = new_scratch_path(spark, "zip-counts")
    incidents = replay_incidents(
        spark, data_dir, ["date_occ", "weapon_used_cd", *POINT_COLUMNS], scratch_dir
    )
    geocodes = load(spark, data_dir, "geocodes")
    run_until_caught_up(
        track_zip_counts(
            incidents, geocodes, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
        )
    )
    return SnapshotTable(spark, f"{scratch_dir}/table").read()
