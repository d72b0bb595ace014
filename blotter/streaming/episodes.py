"""Incremental sessionisation of repeat incidents at the same point into episodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from blotter.operators.rows import count_by, filter_valid_dates, filter_valid_locations
from blotter.schemas import POINT_COLUMNS
from blotter.sources.layers import LayeredTable
from blotter.sources.snapshots import Batch, SnapshotTable
from blotter.streaming.arrivals import run_until_caught_up, replay_incidents
from blotter.streaming.sinks import update_table
from blotter.workspace import new_scratch_path


def merge_intervals(intervals: DataFrame, gap_days: int) -> DataFrame:
    """Merge each point's date intervals that overlap or are at most ``gap_days`` apart.

    Pass at most a few intervals per point and day, so the date range bounds each window partition.

    Each episode is derived from the running aggregates at its last interval and those at the end of
    the previous episode. This takes one shuffle and one sort; grouping by episode would add another
    shuffle.
    """
    ordered_window = "PARTITION BY lat, lon ORDER BY first_day, last_day"
    cumulative_window = f"{ordered_window} ROWS UNBOUNDED PRECEDING"
    episode_ends = intervals.selectExpr(
        "*",
        f"min(first_day) OVER ({cumulative_window}) AS earliest_day",
        f"max(last_day) OVER ({cumulative_window}) AS reached_day",
        f"sum(incidents_total) OVER ({cumulative_window}) AS running_total",
        f"lead(first_day) OVER ({ordered_window}) AS next_day",
    ).filter(f"next_day IS NULL OR datediff(next_day, reached_day) > {gap_days}")
    return episode_ends.selectExpr(
        *POINT_COLUMNS,
        f"coalesce(lag(next_day) OVER ({ordered_window}), earliest_day) AS first_day",
        "reached_day AS last_day",
        f"running_total - lag(running_total, 1, 0) OVER ({ordered_window}) AS incidents_total",
    )


def get_episode_table(
    spark: SparkSession, path: str, gap_days: int = 7
) -> LayeredTable:
    """Return the table that ``track_episodes`` maintains at ``path`` with the same ``gap_days``."""
    return LayeredTable(
        spark, path, lambda intervals: merge_intervals(intervals, gap_days)
    )


def track_episodes(
    incidents: DataFrame, path: str, checkpoint_dir: str, gap_days: int = 7
) -> DataStreamWriter:
    """Maintain a table of episodes: runs of incidents at one point at most ``gap_days`` apart.

    A late incident can merge two episodes, and both are then replaced in one commit. Spark's session
    windows cannot retract a session without a watermark, so the output table serves as the state.
    Each batch writes only its own episodes; the table from ``get_episode_table`` merges them with
    earlier ones.
    """

    def merge_batch(table: SnapshotTable, batch_df: DataFrame, batch: Batch) -> None:
        daily_counts = count_by(
            filter_valid_dates(filter_valid_locations(batch_df)),
            [*POINT_COLUMNS, "occurred_on AS first_day"],
        )
        intervals = daily_counts.selectExpr("*", "first_day AS last_day")
        get_episode_table(table.spark, table.path, gap_days).add(intervals, batch)

    return update_table(incidents, path, checkpoint_dir, merge_batch)


def stream_point_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the incidents and return the episodes of repeat incidents at each point."""
    scratch_dir = new_scratch_path(spark, "episodes")
    incidents = replay_incidents(
        spark, data_dir, ["date_occ", *POINT_COLUMNS], scratch_dir
    )
    run_until_caught_up(
        track_episodes(incidents, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint")
    )
    return get_episode_table(spark, f"{scratch_dir}/table").read()
