"""Small test cases with expected results calculated by hand rather than by another query."""

import math
from datetime import UTC, date, datetime

import pytest

from blotter.quality.point_repair import propose_point_repairs
from blotter.revisions.closing_times import estimate_open_shares
from blotter.revisions.status_history import count_at_month_ends, build_status_periods
from blotter.schemas import REVISION_SCHEMA
from blotter.spatial.cell_trends import score_cell_trends
from blotter.trends.late_reports import estimate_late_reports
from tests.support import assert_same_rows, format_date, make_df

# Reporting triangle: report counts per occurrence month in 2020, indexed by lag in months.
TRIANGLE = {1: (40, 10, 10), 2: (60, 40), 3: (80,)}


def report(occurred_date, reported_date):
    return {
        "area": 1,
        "date_occ": format_date(occurred_date),
        "date_rptd": format_date(reported_date),
    }


@pytest.fixture
def triangle():
    return [
        report(date(2020, month, 5), date(2020, month + lag_months, 9))
        for month, counts in TRIANGLE.items()
        for lag_months, count in enumerate(counts)
        for _ in range(count)
    ]


def test_late_report_estimates_match_triangle_despite_outlier_date(spark, triangle):
    # Cumulative counts grow by a factor of 150/100 in the second month and 60/50 in the third.
    outlier = report("2032-01-01", "2032-01-02")
    assert_same_rows(
        estimate_late_reports(make_df(spark, [*triangle, outlier])).drop("area"),
        [
            (date(2020, 1, 1), 60, 1.0, 60.0),
            (date(2020, 2, 1), 100, 1 / 1.2, 120.0),
            (date(2020, 3, 1), 80, 1 / 1.8, 144.0),
            (date(2032, 1, 1), 1, 1.0, 1.0),
        ],
    )


def test_expected_total_is_never_below_reported_total(spark, triangle):
    rows = triangle + [report("2020-03-05", "2020-04-01")] * 100
    estimate = estimate_late_reports(make_df(spark, rows), as_of=date(2020, 3, 31))
    assert_same_rows(
        estimate.select("reported_total", "expected_total"),
        [(60, 60.0), (100, 120.0), (180, 180.0)],
    )


def test_points_are_repaired_by_coordinate_swap_or_address_majority_vote(spark):
    rows = [
        (1, 7, "Main St", 34.0, -118.0),
        (2, 7, " main  st", 34.0, -118.0),
        (3, 7, "MAIN ST", 35.0, -118.0),
        (4, 7, "Side St", 36.0, -118.0),
        (5, 7, "Side St", 37.0, -118.0),
        (6, 7, "Main St", 0.0, 0.0),
        (7, 7, "Main St", -117.0, 33.0),
        (8, 7, "Side St", None, None),
        (9, 8, "Main St", None, None),
    ]
    columns = ["report_no", "district_no", "address", "lat", "lon"]
    incidents = make_df(spark, [dict(zip(columns, row, strict=True)) for row in rows])
    assert_same_rows(
        propose_point_repairs(incidents).drop("lat", "lon"),
        [
            (6, "address", 34.0, -118.0),
            (7, "swapped", 33.0, -117.0),
            (8, "none", None, None),
            (9, "none", None, None),
        ],
    )


def test_two_year_cell_trend_z_score_equals_signed_sqrt_of_chi_squared(spark):
    # The contingency table (10, 30; 30, 10) has chi-squared = 80 * (100 - 900)^2 / 40^4 = 20.
    counts = {(1.0, 2015): 10, (1.0, 2016): 30, (2.0, 2015): 30, (2.0, 2016): 10}
    rows = [
        {"lat": lat, "lon": 1.0, "date_occ": format_date(date(year, 6, 1))}
        for (lat, year), count in counts.items()
        for _ in range(count)
    ]
    assert_same_rows(
        score_cell_trends(make_df(spark, rows)).select(
            "cell_y", "years_later", "z_score", "trend"
        ),
        [(200, 0.25, math.sqrt(20), "rising"), (400, -0.25, -math.sqrt(20), "falling")],
    )


def test_statuses_are_counted_as_of_each_month_end(spark):
    changes = [(1, 1, "OP"), (2, 1, "OP"), (2, 1, "CL"), (1, 3, "CL"), (2, 4, None)]
    rows = [
        {
            "revision_id": revision_id,
            "published_at": datetime(2021, month, 10 + revision_id, tzinfo=UTC),
            "change_kind": "upsert" if status else "delete",
            "report_no": report_no,
            "status_cd": status,
        }
        for revision_id, (report_no, month, status) in enumerate(changes)
    ]
    counts = count_at_month_ends(
        build_status_periods(make_df(spark, rows * 2, REVISION_SCHEMA))
    )
    expected_monthly_counts = {"OP": (1, 1, 0, 0), "CL": (1, 1, 2, 1)}
    assert_same_rows(
        counts.selectExpr("status_cd", "month(month_end)", "reports_total"),
        [
            (status, *entry)
            for status, totals in expected_monthly_counts.items()
            for entry in enumerate(totals, 1)
        ],
    )


def test_deleted_and_open_cases_are_right_censored(spark):
    base_report = {"area": 1, "status_cd": "OP", "date_rptd": format_date("2021-01-10")}
    reports = [base_report | {"report_no": report_no} for report_no in range(5)]
    changes = [(0, 12, "CL"), (0, 30, "AR"), (1, 13, None), (2, 15, "RF"), (3, 9, "CL")]
    revisions = [
        {
            "revision_id": day,
            "published_at": datetime(2021, 1, day, 23, tzinfo=UTC),
            "change_kind": "upsert" if status else "delete",
            "report_no": report_no,
            "status_cd": status,
        }
        for report_no, day, status in changes
    ]
    open_shares = estimate_open_shares(
        make_df(spark, reports * 2), make_df(spark, revisions * 2, REVISION_SCHEMA)
    )
    assert_same_rows(open_shares, [(1, 2, 5, 1, 4 / 5), (1, 5, 3, 1, 4 / 5 * 2 / 3)])
