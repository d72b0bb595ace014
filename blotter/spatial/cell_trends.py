"""Detect map cells whose incident counts are rising or falling relative to the citywide trend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.sql import double
from blotter.operators.rows import (
    CELL_COLUMNS,
    filter_valid_dates,
    filter_valid_locations,
    with_map_cell,
)
from blotter.sources.tables import load_incidents
from blotter.workspace import checkpoint


def score_cell_trends(incidents: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Compute each non-empty cell's Cochran-Armitage ``z_score`` for a trend across years.

    ``years_later`` is the cell's mean incident year minus the citywide mean. ``trend`` is
    ``rising`` or ``falling`` if the absolute score is at least ``z_threshold``, else ``steady``.
    The score is null if there is only one cell or only one year.
    """
    cell_stats = checkpoint(
        with_map_cell(filter_valid_dates(filter_valid_locations(incidents)))
        .selectExpr(*CELL_COLUMNS, "year(occurred_on) - 2000L AS year")
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.expr("count(*) AS incidents_total"),
            F.expr("sum(year) AS years"),
            F.expr("sum(year * year) AS squares"),
        )
    )
    city_stats = cell_stats.selectExpr(
        """struct(sum(incidents_total) AS total, sum(years) / sum(incidents_total) AS mean,
                  sum(squares) / sum(incidents_total) AS mean_square)"""
    )
    variance = "(city.mean_square - city.mean * city.mean) * (1 / incidents_total - 1 / city.total)"
    return (
        cell_stats.withColumn("city", city_stats.scalar())
        .selectExpr("*", "years / incidents_total - city.mean AS years_later")
        .selectExpr(
            *CELL_COLUMNS,
            "incidents_total",
            "years_later",
            f"IF({variance} > 0, years_later / sqrt({variance}), NULL) AS z_score",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN z_score >= {double(z_threshold)} THEN 'rising'
                     WHEN z_score <= {double(-z_threshold)} THEN 'falling'
                     ELSE 'steady' END AS trend""",
        )
    )


def emerging_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score map cells by whether their share of citywide incidents is rising or falling."""
    return score_cell_trends(load_incidents(spark, data_dir))
