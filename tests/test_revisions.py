import pyarrow.parquet as pq
import pytest
from blotter.revisions.merge import (
    apply_revisions,
    read_current_incidents,
    get_or_create_current_table,
)
from blotter.revisions.monthly_counts import (
    get_or_create_monthly_counts,
    refresh_counts,
)
from blotter.sources.layers import LayeredTable
from blotter.sources.snapshots import SnapshotTable
from blotter.sources.tables import load
from tests.support import assert_same_rows


@pytest.fixture
def incidents(spark, awkward_dir):
    return load(spark, awkward_dir, "incidents_2020s")


@pytest.fixture
def revisions(spark, awkward_dir):
    return load(spark, awkward_dir, "incident_revisions")


def test_sparse_revisions_append_small_delta_without_rewriting_files(
    spark, sample_dir, tmp_path
):
    def get_file_sizes():
        return {path: path.stat().st_size for path in tmp_path.rglob("*.parquet")}

    table = get_or_create_current_table(
        load(spark, sample_dir, "incidents_2010s"), tmp_path
    )
    sizes_before = get_file_sizes()
    apply_revisions(table, load(spark, sample_dir, "incident_revisions").limit(200))
    assert get_file_sizes().items() > sizes_before.items()
    assert sum(get_file_sizes().values()) < 1.1 * sum(sizes_before.values())


def test_compaction_bounds_layer_count_and_write_amplification(spark, tmp_path):
    table = LayeredTable(spark, tmp_path, lambda df: df.distinct())
    for batch_id in range(12):
        table.add(spark.range(5000 * batch_id, 5000 * (batch_id + 1) + 1, 1, 1))
    assert table.read().count() == 60_001
    assert len(SnapshotTable(spark, tmp_path).partitions) <= 5
    rows_written = sum(
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    )
    assert rows_written < 4 * 60_000


def test_repeated_incremental_refresh_matches_full_recompute(
    incidents, revisions, tmp_path
):
    for predicate in ("revision_id < 600", "revision_id > 400", "revision_id < 600"):
        counts = get_or_create_monthly_counts(incidents, tmp_path / "counts")
        refresh_counts(counts, incidents, revisions.filter(predicate))

    table = get_or_create_current_table(incidents, tmp_path / "current")
    apply_revisions(table, revisions)
    recomputed = get_or_create_monthly_counts(
        read_current_incidents(table), tmp_path / "fresh"
    )
    columns = ["year_month", "area", "after_total"]
    assert_same_rows(
        counts.read().filter("after_total > 0").select(columns),
        recomputed.read().select(columns),
    )
