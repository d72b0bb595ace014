"""Deduplicate and reconcile reports filed more than once under the same report number."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import parse_timestamp
from blotter.operators.joins import fits_broadcast, lookup_join
from blotter.operators.rows import count_by, greatest_per_key, union_all
from blotter.sources.tables import load_periods
from blotter.workspace import checkpoint


def get_latest_filings(*periods: DataFrame) -> DataFrame:
    """Return the latest row per report with its ``filings`` count. Pass ``periods`` oldest first.

    Rows are ranked by ``date_rptd``, then period, then row values, all descending. Duplicates are
    rare, so if their report numbers can be broadcast, all other rows bypass the shuffle.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        order_by = [parse_timestamp("date_rptd"), "period_no"]
        return greatest_per_key(df, ["report_no"], order_by, count_as="filings").drop(
            "period_no"
        )

    filings = _union_with_period_no(periods)
    counts = count_by(filings, ["report_no"], "filings")
    duplicate_keys = checkpoint(counts.filter("filings > 1").select("report_no"))
    if not fits_broadcast(duplicate_keys):
        return deduplicate(filings)
    duplicate_filings = filings.join(
        F.broadcast(duplicate_keys), "report_no", "left_semi"
    )
    unique_filings = filings.join(F.broadcast(duplicate_keys), "report_no", "left_anti")
    return deduplicate(duplicate_filings).union(
        unique_filings.selectExpr("* EXCEPT (period_no)", "1L AS filings")
    )


def reconcile_periods(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Compare the reports present in both tables, which a plain union would double-count.

    ``shared_versions`` counts a report's distinct rows that occur in both tables, and
    ``differing_columns`` lists the columns with more than one value, counting null as a value.
    """
    filings = _union_with_period_no([older, newer])
    shared_keys = checkpoint(
        filings.groupBy("report_no")
        .agg(F.expr("min(period_no) < max(period_no) AS in_both"))
        .filter("in_both")
        .select("report_no")
    )
    versions = (
        lookup_join(filings, shared_keys, ["report_no"], "left_semi")
        .groupBy(*older.columns)
        .agg(
            F.expr("count_if(period_no = 0) AS rows_older"),
            F.expr("count_if(period_no = 1) AS rows_newer"),
        )
    )
    diff_exprs = ", ".join(
        f"IF(min(struct({name})) != max(struct({name})), '{name}', NULL)"
        for name in older.columns
        if name != "report_no"
    )
    return versions.groupBy("report_no").agg(
        F.expr("sum(rows_older) AS rows_older"),
        F.expr("sum(rows_newer) AS rows_newer"),
        F.expr("count_if(rows_older > 0 AND rows_newer > 0) AS shared_versions"),
        F.expr(f"concat_ws(',', {diff_exprs}) AS differing_columns"),
    )


def latest_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest filing of each report across both period files."""
    return get_latest_filings(*load_periods(spark, data_dir).values())


def reconcile_period_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports present in both period files and the differences between their rows."""
    return reconcile_periods(
        *load_periods(spark, data_dir).values()
    ).withColumnsRenamed({"rows_older": "rows_2010s", "rows_newer": "rows_2020s"})


def _union_with_period_no(periods: Sequence[DataFrame]) -> DataFrame:
    return union_all(
        period.selectExpr("*", f"{index} AS period_no")
        for index, period in enumerate(periods)
    )
