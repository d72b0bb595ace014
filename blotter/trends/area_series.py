"""Hour-of-week profiles, monthly trends and daily spikes per precinct."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import parse_date, hour_from_hhmm, is_valid_hhmm
from blotter.operators.ordered import trailing_sum_sql
from blotter.operators.rows import (
    count_by,
    filter_valid_dates,
    fill_missing_months,
    sum_by,
)
from blotter.sources.tables import load_incidents
from blotter.workspace import checkpoint

_HOURS_PER_WEEK = 7 * 24


def compute_daily_counts(incidents: DataFrame) -> DataFrame:
    """Return checkpointed ``incidents_total`` per non-null ``area`` and valid ``occurred_on``."""
    # Date strings have low cardinality, so aggregate before parsing them.
    raw_counts = count_by(incidents.filter("area IS NOT NULL"), ["area", "date_occ"])
    daily_counts = sum_by(
        raw_counts, ["area", f"{parse_date()} AS occurred_on"], "incidents_total"
    )
    return checkpoint(daily_counts).filter("occurred_on IS NOT NULL")


def compute_hour_of_week_profile(incidents: DataFrame) -> DataFrame:
    """Return each precinct's incident count and share for all 168 weekly hours. Monday is 1."""
    valid_df = filter_valid_dates(
        incidents.filter(f"area IS NOT NULL AND {is_valid_hhmm()}")
    )
    counts = count_by(
        valid_df, ["area", f"weekday(occurred_on) * 24 + {hour_from_hhmm()} AS slot"]
    )
    profiles = counts.groupBy("area").agg(
        F.expr(
            "map_from_entries(collect_list(struct(slot, incidents_total))) AS counts"
        ),
        F.expr("sum(incidents_total) AS area_total"),
    )
    return profiles.selectExpr(
        "*", f"explode(sequence(0, {_HOURS_PER_WEEK - 1})) AS slot"
    ).selectExpr(
        "area",
        "CAST(slot DIV 24 + 1 AS int) AS weekday",
        "slot % 24 AS hour",
        "coalesce(counts[slot], 0) AS incidents_total",
        "coalesce(counts[slot], 0) / area_total AS share",
    )


def compute_monthly_trend(incidents: DataFrame) -> DataFrame:
    """Return monthly precinct counts with year-on-year change, 12-month and year-to-date totals.

    Missing months are filled in. A metric is null if it needs a month before the series starts.
    """
    window_spec = "PARTITION BY area ORDER BY month_start"
    trailing_sum = f"sum(incidents_total) OVER ({window_spec} ROWS 11 PRECEDING)"
    counts = compute_daily_counts(incidents).selectExpr(
        "*", "trunc(occurred_on, 'month') AS month_start"
    )
    return fill_missing_months(counts, "area", "incidents_total").selectExpr(
        "*",
        f"incidents_total - lag(incidents_total, 12) OVER ({window_spec}) AS change_on_year",
        f"IF(row_number() OVER ({window_spec}) >= 12, {trailing_sum}, NULL) AS trailing_total",
        """sum(incidents_total) OVER (PARTITION BY area, year(month_start) ORDER BY month_start)
           AS year_to_date""",
    )


def find_spikes(
    incidents: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_count: int = 3,
) -> DataFrame:
    """Find daily precinct counts more than ``z_threshold`` standard deviations above the baseline.

    The baseline is the preceding ``baseline_days``, with missing days counted as 0. Days without a
    full baseline window are excluded. The comparison uses integer arithmetic, so rounding errors
    cannot flag a count that is exactly at the threshold.
    """
    daily_counts = compute_daily_counts(incidents).selectExpr(
        "*",
        "unix_date(occurred_on) AS day",
        "CAST(incidents_total AS decimal(13)) AS total",
    )
    return (
        daily_counts.selectExpr(
            "*",
            f"{trailing_sum_sql('total', ['area'], 'day', baseline_days)} AS baseline",
            f"{trailing_sum_sql('total * total', ['area'], 'day', baseline_days)} AS squares",
        )
        .filter(
            F.col("day")
            >= daily_counts.selectExpr(f"min(day) + {baseline_days}").scalar()
        )
        .selectExpr(
            "*",
            f"{baseline_days} * total - baseline AS excess",
            f"{baseline_days} * squares - baseline * baseline AS scatter",
        )
        .filter(f"total >= {min_count} AND excess > 0")
        .filter(f"excess * excess > {z_threshold**2} * scatter")
        .selectExpr(
            "area",
            "occurred_on",
            "incidents_total",
            f"CAST(baseline AS double) / {baseline_days} AS baseline_mean",
            f"sqrt(scatter) / {baseline_days} AS baseline_sd",
        )
    )


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each precinct's full weekday-by-hour incident matrix, for shift planning."""
    return compute_hour_of_week_profile(load_incidents(spark, data_dir))


def monthly_area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each precinct's monthly series with year-on-year change and running totals."""
    return compute_monthly_trend(load_incidents(spark, data_dir))


def daily_area_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a precinct's incident count spiked above its four-week baseline."""
    return find_spikes(load_incidents(spark, data_dir))
