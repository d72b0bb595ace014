"""Merge-on-read table of current incidents, maintained from the revision feed.

The base incidents are written once, and each merge writes only its latest revision per report as a
delta. Revised reports retain their revision metadata and deleted reports are kept as tombstones, so
out-of-order, late and duplicate revisions are all safe to apply.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.joins import anti_join
from blotter.operators.rows import greatest_per_key
from blotter.schemas import INCIDENT_SCHEMA, REVISION_SCHEMA
from blotter.sources.layers import LayeredTable
from blotter.sources.snapshots import Batch
from blotter.sources.tables import load
from blotter.workspace import new_scratch_path

IS_DELETE = "(change_kind <=> 'delete')"


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per report by ``published_at``, then highest ``revision_id``."""
    return greatest_per_key(revisions, ["report_no"], ["published_at", "revision_id"])


def get_current_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the current incidents table at ``path``."""
    return LayeredTable(spark, path, _resolve_latest_versions)


def get_or_create_current_table(incidents: DataFrame, path: str) -> LayeredTable:
    """Return the table at ``path``, initialising it from ``incidents`` if it does not exist."""
    table = get_current_table(incidents.sparkSession, path)
    if not table.exists():
        columns = [
            name if name in INCIDENT_SCHEMA else f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in REVISION_SCHEMA.items()
        ]
        table.add(incidents.selectExpr(*columns))
    return table


def apply_revisions(
    table: LayeredTable, revisions: DataFrame, batch: Batch | None = None
) -> None:
    """Atomically merge revisions into a table from ``get_or_create_current_table``."""
    table.add(revisions.select(*REVISION_SCHEMA), batch)


def read_current_incidents(table: LayeredTable) -> DataFrame:
    """Read the non-deleted rows, each with its source ``revision_id`` (null if never revised)."""
    return (
        table.read().filter(f"NOT {IS_DELETE}").select(*INCIDENT_SCHEMA, "revision_id")
    )


def merge_incident_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all revisions into the current period's table and return the resulting incidents."""
    incidents = load(spark, data_dir, "incidents_2020s")
    table = get_or_create_current_table(incidents, new_scratch_path(spark, "current"))
    apply_revisions(table, load(spark, data_dir, "incident_revisions"))
    return read_current_incidents(table)


def _resolve_latest_versions(rows: DataFrame) -> DataFrame:
    revisions = rows.filter("revision_id IS NOT NULL")
    unrevised = anti_join(rows.filter("revision_id IS NULL"), revisions, ["report_no"])
    return unrevised.union(winning_revisions(revisions))
