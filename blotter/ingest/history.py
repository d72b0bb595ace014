"""Build and publish a typed history table of all incidents, partitioned by year."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.dates import combine_date_time, parse_date
from blotter.functions.geo import is_known_location
from blotter.operators.rows import union_tagged
from blotter.sources.snapshots import SnapshotTable
from blotter.sources.tables import load_periods
from blotter.workspace import new_scratch_path


def build_typed_history(periods: Mapping[str, DataFrame]) -> DataFrame:
    """Union all periods with a ``source`` column, parse dates and null out unknown coordinates."""
    return (
        union_tagged(periods)
        .selectExpr("*", f"{parse_date('date_occ')} AS occurred_on")
        .selectExpr(
            "* EXCEPT (lat, lon)",
            "year(occurred_on) AS year",
            f"{combine_date_time('occurred_on')} AS occurred_at",
            f"{parse_date('date_rptd')} AS reported_on",
            f"IF({is_known_location()}, lat, NULL) AS lat",
            f"IF({is_known_location()}, lon, NULL) AS lon",
        )
    )


def publish_history(
    periods: Mapping[str, DataFrame],
    path: str,
    years: Iterable[int | None] | None = None,
) -> SnapshotTable:
    """Publish the full history at ``path``, or overwrite only the partitions for ``years``.

    Rows without a valid date go to the ``None`` partition. Reads are partition-pruned:
    ``table.read([2015])`` opens only that year's files. Readers see the previous snapshot until
    the new one is committed.
    """
    history = build_typed_history(periods)
    table = SnapshotTable(history.sparkSession, path, partition_by="year")
    if years is None:
        table.overwrite(history)
    else:
        years = list(years)
        predicates = [
            "year IS NULL" if year is None else f"year = {year:d}" for year in years
        ]
        table.replace_partitions(
            history.filter(" OR ".join(predicates) or "false"), years
        )
    return table


def publish_incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the period files as one table partitioned by year and read back its main columns."""
    table = publish_history(
        load_periods(spark, data_dir), new_scratch_path(spark, "history")
    )
    time_columns = ["year", "occurred_on", "occurred_at", "reported_on"]
    return table.read().select(
        "source", "report_no", *time_columns, "area", "lat", "lon"
    )
