"""Household income by ZIP code and its relationship to incident counts.

ZIP codes have five digits, so there are at most 100,000 of them. This bounds the size of the income
broadcast and of every window over ZIP codes in this module, regardless of incident volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import descent_label
from blotter.functions.dates import parse_year
from blotter.functions.text import digits_to_int
from blotter.operators.ordered import with_global_row_number
from blotter.operators.rows import filter_valid_dates, sum_by
from blotter.postal.geocodes import ZipLookup
from blotter.sources.tables import load, load_incidents
from blotter.workspace import checkpoint


def with_income(df: DataFrame, incomes: DataFrame, keep_all: bool = False) -> DataFrame:
    """Add ``median_income`` by ``zip_code``, using the maximum if a ZIP code has several rows.

    ``income_rows`` counts the ZIP code's rows with a parseable income, and is null if the ZIP code
    is not in ``incomes``. Rows without an income are dropped unless ``keep_all`` is set.
    """
    income_by_zip = (
        incomes.filter("zip_code >= 0 AND zip_code <= 99999")
        .selectExpr("zip_code", f"{digits_to_int('estimated_median_income')} AS income")
        .groupBy("zip_code")
        .agg(
            F.expr("max(income) AS median_income"),
            F.expr("count(income) AS income_rows"),
        )
    )
    joined = df.join(F.broadcast(income_by_zip), "zip_code", "left")
    return joined if keep_all else joined.filter("median_income IS NOT NULL")


def select_income_extremes(
    df: DataFrame, k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Select rows in the ``k`` highest- and ``k`` lowest-income ZIP codes per ``within`` group.

    Adds ``income_group`` and ``place``, the ZIP code's rank in that group. Ties go to the smaller
    ZIP code. The groups overlap if there are fewer than ``2 * k`` ZIP codes.
    """
    rank_expr = f"""
        dense_rank() OVER (
            PARTITION BY {", ".join([*within, "income_group"])}
            ORDER BY IF(income_group = 'highest', -median_income, median_income), zip_code)"""
    return (
        df.selectExpr("*", "explode(array('highest', 'lowest')) AS income_group")
        .selectExpr("*", f"{rank_expr} AS place")
        .filter(f"place <= {k}")
    )


def extreme_zips_by_year(
    incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame, k: int = 3
) -> DataFrame:
    """Return each year's ``k`` highest- and lowest-income ZIP codes among those with victims."""
    counts = _count_by_year_and_zip(
        incidents.filter("vict_descent IS NOT NULL"), geocodes, incomes
    )
    return select_income_extremes(counts, k, within=["year"]).selectExpr(
        "year",
        "income_group",
        "place",
        "zip_code",
        "median_income",
        "incidents_total AS total_victims",
    )


def descent_by_income_band(
    incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame, num_bands: int = 5
) -> DataFrame:
    """Count victims by year, descent and ZIP code income quantile, from 1 (lowest) to ``num_bands``."""
    victims = incidents.filter("vict_descent IS NOT NULL")
    counts = checkpoint(
        _count_by_year_and_zip(victims, geocodes, incomes, "vict_descent")
    )
    order_by = ["median_income", "zip_code"]
    ranked_zips = with_global_row_number(
        counts.select(*order_by).distinct(), order_by, "place"
    )
    band_expr = f"CAST({num_bands} * (place - 1) DIV {ranked_zips.count() or 1} + 1 AS int) AS income_band"
    banded_counts = counts.join(
        F.broadcast(ranked_zips.selectExpr("zip_code", band_expr)), "zip_code"
    )
    keys = ["year", "income_band", f"{descent_label()} AS victim_descent"]
    return sum_by(banded_counts, keys, "incidents_total").selectExpr(
        "* EXCEPT (incidents_total)",
        "incidents_total AS total_victims",
        "incidents_total / sum(incidents_total) OVER (PARTITION BY year, income_band) AS share",
    )


def correlate_with_income(
    incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame
) -> DataFrame:
    """Compute the yearly correlation between income and incident count across ZIP codes.

    Returns the Pearson and Spearman coefficients (null if either variable is constant) and the
    least-squares slope, in incidents per 10,000 of income.
    """

    def average_rank_sql(column: str) -> str:
        min_rank = f"rank() OVER (PARTITION BY year ORDER BY {column})"
        max_rank = f"count(*) OVER (PARTITION BY year ORDER BY {column})"
        return f"({min_rank} + {max_rank}) / 2"

    def correlation_sql(x: str, y: str) -> str:
        # The built-in corr raises in ANSI mode when a variable is constant.
        return f"""
            IF(min({x}) < max({x}) AND min({y}) < max({y}),
               try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"""

    observations = _count_by_year_and_zip(incidents, geocodes, incomes).selectExpr(
        "year",
        "median_income AS income",
        "incidents_total AS total",
        f"{average_rank_sql('median_income')} AS income_rank",
        f"{average_rank_sql('incidents_total')} AS total_rank",
    )
    slope_expr = "try_divide(covar_pop(income, total), var_pop(income)) * 10000"
    return observations.groupBy("year").agg(
        F.expr("count(*) AS zips_total"),
        F.expr(f"{correlation_sql('income', 'total')} AS pearson"),
        F.expr(f"{correlation_sql('income_rank', 'total_rank')} AS spearman"),
        F.expr(f"IF(min(income) < max(income), {slope_expr}, NULL) AS slope"),
    )


def count_lookup_losses(
    incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame
) -> DataFrame:
    """Count incidents per year by the first filter or lookup that drops them from the income reports."""
    projected = incidents.selectExpr(
        "lat",
        "lon",
        f"{parse_year()} AS year",
        "vict_descent IS NOT NULL AS has_descent",
    )
    counts = ZipLookup(geocodes).count_all(projected, ["year", "has_descent"])
    outcome_expr = """
        CASE WHEN NOT has_descent THEN 'no_descent'
             WHEN NOT is_geocoded THEN 'no_geocode'
             WHEN zip_code IS NULL THEN 'no_zip'
             WHEN income_rows IS NULL THEN 'zip_not_listed'
             WHEN median_income IS NULL THEN 'no_income'
             ELSE 'kept' END AS outcome"""
    totals = sum_by(
        with_income(counts, incomes, keep_all=True),
        ["year", outcome_expr],
        "incidents_total",
    )
    return totals.selectExpr(
        "*", "incidents_total / sum(incidents_total) OVER (PARTITION BY year) AS share"
    )


def load_income_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the incident, geocode and income tables from ``data_dir``."""
    return (
        load_incidents(spark, data_dir),
        load(spark, data_dir, "geocodes"),
        load(spark, data_dir, "zip_incomes"),
    )


def income_extreme_zips_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's three highest- and three lowest-income ZIP codes among those with victims."""
    return extreme_zips_by_year(*load_income_inputs(spark, data_dir))


def descent_by_income_fifth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count victims by year, descent and ZIP code income quintile."""
    return descent_by_income_band(*load_income_inputs(spark, data_dir))


def income_incident_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly correlation between a ZIP code's income and its incident count."""
    return correlate_with_income(*load_income_inputs(spark, data_dir))


def join_loss_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incidents dropped by each filter and lookup of the descent report, per year."""
    return count_lookup_losses(*load_income_inputs(spark, data_dir))


def _count_by_year_and_zip(
    incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame, *group_cols: str
) -> DataFrame:
    dated_incidents = filter_valid_dates(incidents).selectExpr(
        "*", "year(occurred_on) AS year"
    )
    return with_income(
        ZipLookup(geocodes).count(dated_incidents, ["year", *group_cols]), incomes
    )
