"""Materialised incident counts per month and precinct, refreshed incrementally from revisions."""

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.dates import parse_year_month
from blotter.operators.joins import anti_join, semi_join
from blotter.operators.rows import sum_by, union_all
from blotter.revisions.merge import IS_DELETE, winning_revisions
from blotter.sources.layers import LayeredTable
from blotter.sources.snapshots import SnapshotTable
from blotter.sources.tables import load
from blotter.workspace import checkpoint, new_scratch_path

_TOTAL_COLUMNS = ("before_total", "removed_total", "added_total")


def get_or_create_monthly_counts(incidents: DataFrame, path: str) -> SnapshotTable:
    """Return the counts table at ``path``, building it from ``incidents`` if it does not exist."""
    table = SnapshotTable(incidents.sparkSession, path)
    if not table.exists():
        table.overwrite(
            _compute_net_totals(
                [_entries(_select_month_and_area(incidents), "before_total")]
            )
        )
    return table


def refresh_counts(
    table: SnapshotTable, incidents: DataFrame, revisions: DataFrame
) -> None:
    """Update the counts of ``incidents`` with ``revisions``, which may be late or duplicated.

    Only the affected reports are recounted: their original rows are subtracted on their first
    revision, and their latest revision replaces the previous one. Revisions go to a write-ahead log
    tagged with the next table version, and stay pending until that version is committed. The
    refresh is therefore idempotent and safe to retry after an interruption.
    """
    is_pending = f"version > {table.version}"
    logged = _log_revisions(table, revisions, is_pending)
    pending = checkpoint(logged.filter(is_pending))
    applied = checkpoint(
        semi_join(logged.filter(f"NOT {is_pending}"), pending, ["report_no"])
    )
    previous = winning_revisions(applied)
    latest = winning_revisions(applied.union(pending))
    newly_revised = anti_join(pending, applied, ["report_no"])
    entries = [
        table.read().drop("after_total"),
        _entries(
            _select_month_and_area(semi_join(incidents, newly_revised, ["report_no"])),
            "removed_total",
        ),
        _entries(
            _select_month_and_area(previous.filter(f"NOT {IS_DELETE}")),
            "added_total",
            weight="-1L",
        ),
        _entries(
            _select_month_and_area(latest.filter(f"NOT {IS_DELETE}")), "added_total"
        ),
    ]
    table.overwrite(
        _compute_net_totals(entries).filter("before_total > 0 OR added_total > 0")
    )


def refresh_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the current period's monthly counts per precinct, before and after revisions."""
    incidents = load(spark, data_dir, "incidents_2020s")
    table = get_or_create_monthly_counts(
        incidents, new_scratch_path(spark, "monthly-counts")
    )
    refresh_counts(table, incidents, load(spark, data_dir, "incident_revisions"))
    return table.read()


def _log_revisions(
    table: SnapshotTable, revisions: DataFrame, is_pending: str
) -> DataFrame:
    def deduplicate_log(rows: DataFrame) -> DataFrame:
        subsets = rows.filter(is_pending), rows.filter(f"NOT {is_pending}")
        return union_all(map(winning_revisions, subsets))

    columns = [
        "report_no",
        "published_at",
        "revision_id",
        "change_kind",
        "date_occ",
        "area",
    ]
    log = LayeredTable(table.spark, f"{table.path}/winners", deduplicate_log)
    log.add(revisions.selectExpr(*columns, f"{table.version + 1} AS version"))
    return log.read()


def _select_month_and_area(df: DataFrame) -> DataFrame:
    return df.selectExpr(f"{parse_year_month()} AS year_month", "area")


def _entries(df: DataFrame, total_column: str, weight: str = "1L") -> DataFrame:
    amounts = [
        f"{weight if name == total_column else '0L'} AS {name}"
        for name in _TOTAL_COLUMNS
    ]
    return df.selectExpr("year_month", "area", *amounts)


def _compute_net_totals(entries: list[DataFrame]) -> DataFrame:
    totals = sum_by(union_all(entries), ["year_month", "area"], *_TOTAL_COLUMNS)
    return totals.selectExpr(
        "*", "before_total - removed_total + added_total AS after_total"
    )
