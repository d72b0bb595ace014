"""Analysis of incidents at identical coordinates.

The data can be heavily skewed: one default address may account for a third of all incidents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import is_firearm
from blotter.functions.dates import is_valid_date, parse_year_month_unchecked
from blotter.operators.joins import lookup_join
from blotter.operators.ordered import OrderedGroups
from blotter.operators.ranking import top_k_per_group
from blotter.operators.rows import count_by, filter_valid_dates, filter_valid_locations
from blotter.schemas import POINT_COLUMNS
from blotter.sources.tables import load_incidents
from blotter.workspace import checkpoint

_YEAR = "year(occurred_on) AS year"


def find_incidents_at_firearm_points(incidents: DataFrame) -> DataFrame:
    """Return non-firearm incidents that share a point and ``year_month`` with a firearm incident."""
    join_keys = [*POINT_COLUMNS, "year_month"]
    valid_incidents = filter_valid_locations(incidents).filter(is_valid_date())
    valid_incidents = valid_incidents.withColumn(
        "year_month", F.expr(parse_year_month_unchecked())
    )
    firearm_months = checkpoint(
        valid_incidents.filter(is_firearm()).select(*join_keys).distinct()
    )
    return lookup_join(
        valid_incidents.filter(f"NOT {is_firearm()}"),
        firearm_months,
        join_keys,
        "left_semi",
    )


def find_busiest_points(incidents: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` points by count per reporting district and year, including ties."""
    counts = count_by(
        filter_valid_dates(filter_valid_locations(incidents)),
        ["district_no", _YEAR, *POINT_COLUMNS],
    )
    return top_k_per_group(counts, ["district_no", "year"], "incidents_total", k)


def measure_concentration(incidents: DataFrame) -> DataFrame:
    """Compute yearly incident concentration metrics.

    These are the highest count at one point, the fewest points that account for half the incidents,
    and the Gini coefficient. Points with equal counts are interchangeable, so only the distinct
    counts are sorted.
    """
    counts = count_by(
        filter_valid_dates(filter_valid_locations(incidents)),
        [_YEAR, *POINT_COLUMNS],
        "each",
    )
    year_window = "PARTITION BY year"
    cumulative_window = "PARTITION BY year ORDER BY each DESC"
    histogram = count_by(counts, ["year", "each"], "tied").selectExpr(
        "*",
        f"sum(tied) OVER ({year_window}) AS points_total",
        f"sum(tied * each) OVER ({year_window}) AS incidents_total",
        f"sum(tied) OVER ({cumulative_window}) - tied AS points_above",
        f"sum(tied * each) OVER ({cumulative_window}) - tied * each AS incidents_above",
    )
    points_needed = (
        "(incidents_total - 2 * incidents_above + 2 * each - 1) DIV (2 * each)"
    )
    gini_numerator = "sum(CAST(tied * each AS decimal(18)) * (points_total - 2 * points_above - tied))"
    return histogram.groupBy("year", "points_total", "incidents_total").agg(
        F.expr("max(each) AS top_point_total"),
        F.expr(f"sum(least(greatest({points_needed}, 0), tied)) AS points_for_half"),
        F.expr(
            f"CAST({gini_numerator} AS double) / points_total / incidents_total AS gini"
        ),
    )


def compute_repeat_intervals(
    incidents: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Return the previous report and the days since it for each distinct point, day and report.

    ``recent_total`` counts the records at the same point 1 to ``lookback_days`` days earlier.
    """
    reports = filter_valid_dates(filter_valid_locations(incidents)).selectExpr(
        *POINT_COLUMNS, "unix_date(occurred_on) AS day", "report_no"
    )
    history = (
        OrderedGroups(
            reports.distinct(),
            POINT_COLUMNS,
            ["day", "report_no"],
            sized_by=filter_valid_locations(incidents),
        )
        .add_previous("previous")
        .add_recent_count("day", lookback_days, "recent_total")
    )
    return history.rows().selectExpr(
        *POINT_COLUMNS,
        "date_from_unix_date(day) AS occurred_on",
        "report_no",
        "previous.report_no AS previous_report_no",
        "day - previous.day AS gap_days",
        "recent_total",
    )


def incidents_at_firearm_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-firearm incidents at points with a firearm incident in the same month."""
    matches = find_incidents_at_firearm_points(load_incidents(spark, data_dir))
    return matches.select("report_no", "year_month", *POINT_COLUMNS, "offence_cd")


def top_points_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three points by count per reporting district and year, including ties."""
    return find_busiest_points(load_incidents(spark, data_dir))


def point_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each year's incidents are across points."""
    return measure_concentration(load_incidents(spark, data_dir))


def repeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's predecessor and prior 30-day report count at the same point."""
    return compute_repeat_intervals(load_incidents(spark, data_dir))
