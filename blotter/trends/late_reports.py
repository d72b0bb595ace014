"""Estimates of recent incidents that have not been reported yet.

Reports can arrive years late, so the latest months of any extract are undercounted. The
chain-ladder method from insurance claims reserving corrects for this: older months provide the
development factors by which a month's count grows from one month of age to the next.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import parse_date_unchecked, is_valid_date
from blotter.functions.sql import typed_literal
from blotter.operators.rows import count_by, filter_valid_dates, sum_by
from blotter.sources.tables import load_incidents
from blotter.workspace import checkpoint

# Report dates after a longer gap than this are outliers, not the end of the extract.
_MAX_GAP_MONTHS = 3


def estimate_late_reports(
    incidents: DataFrame, as_of: date | None = None, min_base_count: int = 20
) -> DataFrame:
    """Return ``reported_total``, ``completeness`` and ``expected_total`` per precinct and month.

    ``as_of`` is a date in the extract's last reporting month. It defaults to the end of the
    contiguous run of months with the most reports, which is robust to outlier dates. Every incident
    with a valid date counts as reported, and the estimate is never below the reported count. A
    report date that is invalid or precedes the incident counts as zero lag. Development factors are
    computed citywide, for each age with a base of at least ``min_base_count`` earlier reports.
    """
    report_month = f"IF({is_valid_date('date_rptd')}, {_month_index_sql(parse_date_unchecked('date_rptd'))}, NULL)"
    month_exprs = [
        "trunc(occurred_on, 'month') AS month_start",
        f"greatest({report_month} - {_month_index_sql('occurred_on')}, 0) AS lateness",
    ]
    counts = checkpoint(count_by(filter_valid_dates(incidents), ["area", *month_exprs]))
    last_month = (
        12 * as_of.year + as_of.month if as_of else _find_last_report_month(counts)
    )
    triangle = counts.selectExpr(
        "*", f"{last_month} - {_month_index_sql('month_start')} AS age"
    )

    factors = typed_literal(
        _compute_development_factors(triangle, min_base_count), "array<array<double>>"
    )
    cumulative_factor = f"aggregate({factors}, 1D, (product, one) -> product * IF(one[0] > age, one[1], 1))"
    return (
        triangle.groupBy("area", "month_start", "age")
        .agg(
            F.expr("sum(incidents_total) AS reported_total"),
            F.expr("sum(IF(lateness <= age, incidents_total, 0)) AS in_time_total"),
        )
        .selectExpr(
            "*",
            f"greatest(in_time_total * {cumulative_factor}, reported_total) AS expected_total",
        )
        .selectExpr(
            "area",
            "month_start",
            "reported_total",
            "reported_total / expected_total AS completeness",
            "expected_total",
        )
    )


def late_report_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each precinct's monthly counts, adjusted for reports that have yet to arrive."""
    return estimate_late_reports(load_incidents(spark, data_dir))


def _month_index_sql(date_expr: str) -> str:
    return f"(12 * year({date_expr}) + month({date_expr}))"


def _find_last_report_month(counts: DataFrame) -> int:
    """Return the index of the last month in the contiguous run with the most reports.

    Collects one row per month, so driver memory is bounded by the date range.
    """
    report_month = f"{_month_index_sql('month_start')} + lateness"
    monthly_totals = sorted(sum_by(counts, [report_month], "incidents_total").collect())
    best_run, run_total = (0, 0), 0
    for (prev_month, _), (month, total) in pairwise([(0, 0), *monthly_totals]):
        run_total = total + run_total * (month - prev_month <= _MAX_GAP_MONTHS)
        best_run = max(best_run, (run_total, month))
    return best_run[1]


def _compute_development_factors(
    triangle: DataFrame, min_base_count: int
) -> list[tuple[int, float]]:
    """Return ``(age, development factor)`` for each age with new reports and a large enough base.

    A report counts towards the base for ages after its reporting lag, up to its month's age.
    """
    deltas = triangle.filter("lateness <= age").selectExpr(
        "stack(2, lateness, incidents_total, 0L, age + 1, 0L, incidents_total) AS (step, new, gone)"
    )
    base_count, factors = 0, []
    for age, added, removed in sorted(
        sum_by(deltas, ["step"], "new", "gone").collect()
    ):
        base_count -= removed
        if added and base_count >= max(min_base_count, 1):
            factors.append((age, 1 + added / base_count))
        base_count += added
    return factors
