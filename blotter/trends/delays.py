"""Statistics on the delay between an incident and its report."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import parse_date_unchecked, is_valid_date
from blotter.operators.ranking import quantile_position
from blotter.operators.rows import count_by, filter_valid_dates
from blotter.sources.tables import load_incidents

_QUANTILES = {"median_days": Fraction(1, 2), "p95_days": Fraction(95, 100)}


def summarise_delays(incidents: DataFrame) -> DataFrame:
    """Return the mean, exact median, exact p95 and maximum delay in days, per year and offence.

    Negative delays are excluded from the statistics and counted in ``negative_total``. Delays are
    whole days, so quantiles are computed from a histogram without sorting the incidents.
    """
    delay_expr = f"datediff({parse_date_unchecked('date_rptd')}, occurred_on) AS delay"
    histogram = count_by(
        filter_valid_dates(incidents).filter(is_valid_date("date_rptd")),
        ["year(occurred_on) AS year", "offence_cd", delay_expr],
        "reports",
    ).selectExpr("*", "IF(delay >= 0, reports, 0) AS counted")
    window_spec = "PARTITION BY year, offence_cd"
    cumulative = histogram.selectExpr(
        "*",
        f"sum(counted) OVER ({window_spec} ORDER BY delay) AS reached",
        f"sum(counted) OVER ({window_spec}) AS total",
    )
    quantile_exprs = [
        f"min(delay) FILTER (WHERE delay >= 0 AND reached >= {quantile_position(q, 'total')})"
        f" AS {name}"
        for name, q in _QUANTILES.items()
    ]
    return cumulative.groupBy("year", "offence_cd").agg(
        F.expr("sum(reports - counted) AS negative_total"),
        F.expr("sum(counted) AS incidents_total"),
        F.expr("try_divide(sum(counted * delay), sum(counted)) AS mean_days"),
        *map(F.expr, quantile_exprs),
        F.expr("max(IF(delay >= 0, delay, NULL)) AS max_days"),
    )


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the days from occurrence to report, by year and offence."""
    return summarise_delays(load_incidents(spark, data_dir))
