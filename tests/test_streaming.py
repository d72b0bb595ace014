"""Streaming results must match batch results despite out-of-order input and restarts."""

import random
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from blotter.schemas import INCIDENT_SCHEMA, LINE_SCHEMA, REVISION_SCHEMA
from blotter.sources.snapshots import SnapshotTable
from blotter.sources.tables import load
from blotter.streaming import reports
from blotter.streaming.arrivals import (
    run_until_caught_up,
    read_file_stream,
    replay_as_stream,
)
from blotter.streaming.episodes import (
    get_episode_table,
    merge_intervals,
    track_episodes,
)
from blotter.streaming.revisions import track_early_revisions
from tests import awkward
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    format_date,
    make_df,
    get_executed_plan,
    rows_of,
)

TABLES = awkward.generate_tables()


class StreamInputDirectory:
    """A file stream source directory, with pending rows split randomly into three batches."""

    def __init__(self, spark, input_dir, schema, rows=()):
        input_dir.mkdir()
        self.folder, self.schema = input_dir, schema
        self.stream = read_file_stream(spark, input_dir, schema, files_per_batch=1)
        rows = random.Random(0).sample(list(rows), len(rows))
        self.parts = [rows[start::3] for start in range(3)]

    def deliver(self, rows=None):
        rows = self.parts.pop() if rows is None else rows
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, self.schema), self.folder / file_name)


def uncommit_last_batch(checkpoint_dir):
    """Delete the last commit to simulate a crash after the sink write, forcing a batch replay."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / file_name).unlink(missing_ok=True)


def test_late_arriving_incident_merges_two_episodes(spark, tmp_path):
    source = StreamInputDirectory(spark, tmp_path / "inbox", INCIDENT_SCHEMA)

    def ingest_and_get_episodes(*days):
        source.deliver(
            [
                {"date_occ": format_date(f"2020-01-{day:02d}"), "lat": 1, "lon": 1}
                for day in days
            ]
        )
        run_until_caught_up(
            track_episodes(source.stream, tmp_path / "table", tmp_path / "checkpoint")
        )
        episodes_df = get_episode_table(spark, tmp_path / "table").read()
        return sorted(
            rows_of(
                episodes_df.selectExpr(
                    "day(first_day)", "day(last_day)", "incidents_total"
                )
            )
        )

    assert ingest_and_get_episodes(1, 15, 23) == [(1, 1, 1), (15, 15, 1), (23, 23, 1)]
    assert ingest_and_get_episodes(8, 8) == [(1, 15, 4), (23, 23, 1)]


def create_spans_df(spark, rows):
    """Create intervals from (lat, lon, first epoch day, last epoch day, incident count) tuples."""
    schema = {
        "lat": "double",
        "lon": "double",
        "first": "int",
        "last": "int",
        "total": "bigint",
    }
    return make_df(spark, rows, schema).selectExpr(
        "lat",
        "lon",
        "date_from_unix_date(first) AS first_day",
        "date_from_unix_date(last) AS last_day",
        "total AS incidents_total",
    )


def test_merge_intervals_uses_one_shuffle_and_one_sort(spark):
    plan = get_executed_plan(
        merge_intervals(create_spans_df(spark, [(1, 1, 0, 0, 1), (1, 1, 5, 5, 1)]), 7)
    )
    assert (plan.count("Exchange "), plan.count("Sort ")) == (1, 1)


def test_merge_intervals_handles_nesting_duplicates_and_edge_case_coordinates(spark):
    nested = [(1, 1, 0, 40, 9), (1, 1, 2, 3, 2), (1, 1, 20, 20, 1), (1, 1, 47, 47, 1)]
    nested_then_gap = [(1, 1, 55, 70, 4), (1, 1, 56, 56, 1), (1, 1, 78, 78, 1)]
    edge_case_rows = [
        (None, 1, 0, 0, 1),
        (None, 1, 7, 7, 1),
        (0.0, 2, 0, 0, 1),
        (-0.0, 2, 1, 1, 1),
    ]
    expected = [
        (1, 1, 0, 47, 26),
        (1, 1, 55, 70, 10),
        (1, 1, 78, 78, 2),
        (None, 1, 0, 7, 4),
        (0, 2, 0, 1, 4),
    ]
    intervals_df = create_spans_df(
        spark, (edge_case_rows + nested_then_gap + nested) * 2
    )
    assert_same_rows(merge_intervals(intervals_df, 7), create_spans_df(spark, expected))
    assert rows_of(merge_intervals(create_spans_df(spark, []), 7)) == []


def test_batch_without_valid_incidents_leaves_episodes_unchanged(spark, tmp_path):
    source = StreamInputDirectory(spark, tmp_path / "inbox", INCIDENT_SCHEMA)
    valid_row = {"date_occ": format_date("1970-01-01"), "lat": 1, "lon": 1}
    # Synthetic invalid values.
    invalid_overrides = [
        {"lat": None},
        {"lat": 0, "lon": 0},
        {"date_occ": None},
        {"date_occ": "NOT KNOWN"},
    ]
    for rows in (
        [],
        [valid_row, valid_row],
        [valid_row | fields for fields in invalid_overrides],
    ):
        source.deliver(rows)
    run_until_caught_up(
        track_episodes(source.stream, tmp_path / "table", tmp_path / "checkpoint")
    )
    episodes_df = get_episode_table(spark, tmp_path / "table").read()
    assert_same_rows(episodes_df, create_spans_df(spark, [(1, 1, 0, 0, 2)]))


def test_revision_join_spreads_skewed_report_across_tasks(spark, tmp_path):
    incidents = StreamInputDirectory(spark, tmp_path / "incidents", INCIDENT_SCHEMA)
    revisions = StreamInputDirectory(spark, tmp_path / "revisions", REVISION_SCHEMA)
    incidents.deliver([{"report_no": 1, "date_rptd": format_date("2021-01-01")}] * 50)
    base_revision = {"report_no": 1, "published_at": datetime(2021, 1, 2, tzinfo=UTC)}
    revisions.deliver(
        [base_revision | {"revision_id": revision_id} for revision_id in range(1000)]
        * 2
    )
    table_path = tmp_path / "table"
    run_until_caught_up(
        track_early_revisions(
            incidents.stream, revisions.stream, table_path, tmp_path / "checkpoint"
        )
    )
    rows_per_task = [
        pq.read_metadata(path).num_rows for path in table_path.glob("*.parquet")
    ]
    assert sum(rows_per_task) == 1000 and max(rows_per_task) < 600


def test_deduplicates_across_batches_without_state_store(spark, tmp_path):
    incidents = StreamInputDirectory(spark, tmp_path / "incidents", INCIDENT_SCHEMA)
    revisions = StreamInputDirectory(spark, tmp_path / "revisions", REVISION_SCHEMA)
    day = format_date("2021-01-01")
    published_at = datetime(2021, 1, 31, tzinfo=UTC)
    for _ in range(2):
        incidents.deliver(
            [{"report_no": 1, "date_rptd": day, "date_occ": day, "premis_cd": 101}]
        )
        revisions.deliver(
            [{"report_no": 1, "revision_id": 7, "published_at": published_at}]
        )

    matches_path = str(tmp_path / "matches")
    counts_path = tmp_path / "counts"
    for writer in (
        track_early_revisions(
            incidents.stream, revisions.stream, matches_path, tmp_path / "matching"
        ),
        reports.track_day_parts(incidents.stream, counts_path, tmp_path / "counting"),
    ):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        assert [len(batch.stateOperators) for batch in query.recentProgress] == [0, 0]
    assert rows_of(
        spark.read.parquet(matches_path).select("revision_id", "days_after")
    ) == [(7, 30)]
    assert rows_of(
        SnapshotTable(spark, counts_path).read().select("reports_total")
    ) == [(1,)]


def test_early_revisions_recover_from_partially_written_batch(
    spark, any_limits, tmp_path
):
    incidents = StreamInputDirectory(spark, tmp_path / "incidents", INCIDENT_SCHEMA)
    revisions = StreamInputDirectory(spark, tmp_path / "revisions", REVISION_SCHEMA)
    incidents.deliver([{"report_no": 1, "date_rptd": format_date("2021-01-01")}])
    base_revision = {"report_no": 1, "published_at": datetime(2021, 1, 2, tzinfo=UTC)}
    revisions.deliver(
        [base_revision | {"revision_id": revision_id} for revision_id in range(100)]
    )
    table_path = tmp_path / "table"
    checkpoint_dir = tmp_path / "checkpoint"
    run_until_caught_up(
        track_early_revisions(
            incidents.stream, revisions.stream, table_path, checkpoint_dir
        )
    )

    max(table_path.glob("*.parquet")).unlink()
    uncommit_last_batch(checkpoint_dir)
    run_until_caught_up(
        track_early_revisions(
            incidents.stream, revisions.stream, table_path, checkpoint_dir
        )
    )
    actual = spark.read.parquet(str(table_path)).select("revision_id")
    assert_same_rows(actual, [(revision_id,) for revision_id in range(100)])


def test_replay_emits_all_rows_across_multiple_batches(spark, tmp_path):
    batch_sizes = []
    stream = replay_as_stream(spark.range(0, 100, 1, 1), str(tmp_path / "arrivals"))
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    run_until_caught_up(
        writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
    )
    assert sorted(batch_sizes) == [32, 34, 34]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
