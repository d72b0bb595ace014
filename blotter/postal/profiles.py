"""Row-level incident enrichment and aggregate profiles by ZIP code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import NIGHT, day_part, descent_label, is_firearm
from blotter.operators.rows import filter_valid_dates, sum_by
from blotter.postal.geocodes import ZipLookup, get_point_zip_codes
from blotter.postal.incomes import load_income_inputs, with_income
from blotter.schemas import POINT_COLUMNS


def enrich(incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame) -> DataFrame:
    """Add ``zip_code``, ``median_income``, ``victim_descent``, ``day_part`` and ``is_firearm``.

    Returns exactly one row per incident, with nulls where a lookup has no match.
    """
    return with_income(
        ZipLookup(geocodes).attach(incidents), incomes, keep_all=True
    ).selectExpr(
        *incidents.columns,
        "zip_code",
        "median_income",
        f"{descent_label()} AS victim_descent",
        f"{day_part()} AS day_part",
        f"{is_firearm()} AS is_firearm",
    )


def profile_zip_years(
    incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame
) -> DataFrame:
    """Return the income, incident and point counts, and busiest month per ZIP code and year.

    Incidents are pre-aggregated by point and year. This removes the skew from default addresses
    before the join and reduces the distinct point count to a sum.
    """
    month_aggs = {
        f"in_month_{month}": f"count_if(month = {month})" for month in range(1, 13)
    }
    total_aggs = {
        "incidents_total": "count(*)",
        "firearm_total": f"count_if({is_firearm()})",
        "night_total": f"count_if({day_part()} = '{NIGHT}')",
        "points_total": "1L",
    }
    point_totals = (
        filter_valid_dates(incidents)
        .selectExpr("*", "year(occurred_on) AS year", "month(occurred_on) AS month")
        .groupBy(*POINT_COLUMNS, "year")
        .agg(
            *(
                F.expr(f"{expr} AS {name}")
                for name, expr in (total_aggs | month_aggs).items()
            )
        )
        .join(
            get_point_zip_codes(geocodes).filter("zip_code IS NOT NULL"),
            list(POINT_COLUMNS),
        )
    )
    zip_totals = sum_by(point_totals, ["zip_code", "year"], *total_aggs, *month_aggs)
    month_counts = f"array({', '.join(month_aggs)})"
    return with_income(zip_totals, incomes, keep_all=True).selectExpr(
        "zip_code",
        "year",
        "median_income",
        *total_aggs,
        f"CAST(array_position({month_counts}, array_max({month_counts})) AS int) AS busiest_month",
    )


def enrich_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every incident with its ZIP code, income, descent label, part of day and firearm flag."""
    return enrich(*load_income_inputs(spark, data_dir)).select(
        "report_no",
        *POINT_COLUMNS,
        "zip_code",
        "median_income",
        "victim_descent",
        "day_part",
        "is_firearm",
    )


def zip_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise incidents by ZIP code and year."""
    return profile_zip_years(*load_income_inputs(spark, data_dir))
