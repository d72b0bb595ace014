"""Kaplan-Meier survival analysis of the time to close a case.

Averaging only closed cases would be biased low, because the slowest are still open. Withdrawn and
still-open cases are right-censored: they stay in the risk set for as long as they were observed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import parse_date_unchecked, is_valid_date, to_utc_date
from blotter.operators.joins import lookup_join
from blotter.revisions.merge import IS_DELETE
from blotter.sources.tables import load
from blotter.workspace import checkpoint

# The statuses that close a case: arrest, closed and referred.
CLOSING_STATUSES = ("AR", "CL", "RF")


def estimate_open_shares(incidents: DataFrame, revisions: DataFrame) -> DataFrame:
    """Estimate the survival curve (``open_share``) per precinct at each ``days_open`` with closures.

    A case takes its start date and precinct from its earliest open filing. It ends at the first
    revision on or after that date that closes or deletes it. Remaining cases are censored at the
    feed's last date.
    """
    start_expr = (
        f"min(struct({parse_date_unchecked('date_rptd')} AS opened_on, area)) AS start"
    )
    is_opening = (
        f"status_cd = 'OP' AND area IS NOT NULL AND {is_valid_date('date_rptd')}"
    )
    start_events = (
        incidents.filter(is_opening).groupBy("report_no").agg(F.expr(start_expr))
    )
    cases = checkpoint(start_events.select("report_no", "start.*"))

    end_events = revisions.filter(
        f"{IS_DELETE} OR status_cd IN {CLOSING_STATUSES}"
    ).selectExpr(
        "report_no",
        f"struct(published_at, revision_id, NOT {IS_DELETE} AS closes) AS ending",
    )
    end_date = to_utc_date("ending.published_at")
    first_end_events = (
        lookup_join(
            end_events, cases, ["report_no"], "left_semi", f"{end_date} >= opened_on"
        )
        .groupBy("report_no")
        .agg(F.min("ending").alias("ending"))
    )
    censor_date = revisions.selectExpr(to_utc_date("max(published_at)")).scalar()
    durations = (
        cases.join(first_end_events, "report_no", "left")
        .withColumn(
            "days_open",
            F.datediff(F.coalesce(F.expr(end_date), censor_date), "opened_on"),
        )
        .groupBy("area", "days_open")
        .agg(
            F.expr("count(*) AS cases_total"),
            F.expr("count_if(ending.closes) AS closed_total"),
        )
    )
    at_risk = "sum(cases_total) OVER (PARTITION BY area ORDER BY days_open DESC) AS at_risk_total"
    survival = F.product(F.expr("1 - closed_total / at_risk_total"))
    return (
        durations.selectExpr("area", "days_open", at_risk, "closed_total")
        .filter("closed_total > 0")
        .withColumn(
            "open_share", survival.over(Window.partitionBy("area").orderBy("days_open"))
        )
    )


def time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of cases still open, by precinct and days since opening."""
    incidents = load(spark, data_dir, "incidents_2020s")
    return estimate_open_shares(incidents, load(spark, data_dir, "incident_revisions"))
