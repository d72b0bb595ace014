"""Report status history (SCD Type 2) for reproducing point-in-time counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import to_utc_date
from blotter.operators.ordered import OrderedGroups
from blotter.operators.rows import fill_missing_months
from blotter.revisions.merge import IS_DELETE
from blotter.sources.tables import load
from blotter.workspace import checkpoint


def build_status_periods(revisions: DataFrame) -> DataFrame:
    """Collapse each report's consecutive revisions with the same state into one validity period.

    A period runs from its first revision to the start of the next period; ``valid_to`` is null for
    the current period. Duplicate revisions are counted once.
    """
    states = revisions.selectExpr(
        "report_no",
        "published_at",
        "revision_id",
        f"{IS_DELETE} AS is_deleted",
        f"IF({IS_DELETE}, NULL, status_cd) AS status_cd",
    ).distinct()
    periods = (
        OrderedGroups(
            states, ["report_no"], ["published_at", "revision_id"], sized_by=revisions
        )
        .add_run_number("is_deleted, status_cd", "period_no")
        .rows()
        .groupBy("report_no", "period_no", "is_deleted", "status_cd")
        .agg(
            F.expr("min(published_at) AS valid_from"),
            F.expr("count(*) AS revisions_total"),
        )
    )
    # Emit each valid_from as the previous period's valid_to. A window function would force all of a
    # report's rows into one task.
    boundaries = periods.selectExpr(
        "report_no",
        """stack(2, period_no, is_deleted, status_cd, valid_from, NULL, revisions_total,
                    period_no - 1, NULL, NULL, NULL, valid_from, NULL)
           AS (period_no, is_deleted, status_cd, valid_from, valid_to, revisions_total)""",
    )
    return (
        boundaries.filter("period_no > 0")
        .groupBy("report_no", F.expr("CAST(period_no AS int) AS period_no"))
        .agg(*(F.expr(f"max({name}) AS {name}") for name in boundaries.columns[2:]))
    )


def count_at_month_ends(periods: DataFrame) -> DataFrame:
    """Count non-deleted reports per status at each UTC month end.

    ``periods`` is the output of ``build_status_periods``. The result covers every month from the
    first to the last change of any status. Counts are a running sum of +1 in a period's start month
    and -1 in its end month, which avoids exploding each period into one row per month.
    """
    deltas = checkpoint(
        periods.selectExpr(
            "*", "stack(2, valid_from, 1, valid_to, -1) AS (changed_at, change)"
        )
        .filter("changed_at IS NOT NULL AND NOT is_deleted")
        .groupBy(
            F.expr(f"trunc({to_utc_date('changed_at')}, 'month') AS month_start"),
            "status_cd",
        )
        .agg(F.expr("sum(change) AS change"))
    )
    return fill_missing_months(deltas, "status_cd", "change").selectExpr(
        "last_day(month_start) AS month_end",
        "status_cd",
        "sum(change) OVER (PARTITION BY status_cd ORDER BY month_start) AS reports_total",
    )


def report_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status periods for each revised report."""
    return build_status_periods(load(spark, data_dir, "incident_revisions"))


def status_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports in the revision feed by status at each month end."""
    return count_at_month_ends(report_status_history(spark, data_dir))
