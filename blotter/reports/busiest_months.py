"""Report the months with the most incidents in each year."""

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.dates import parse_year_month
from blotter.operators.rows import count_by, sum_by, union_tagged
from blotter.plans.sql_steps import run_sql_steps
from blotter.schemas import INCIDENT_SCHEMA
from blotter.sources.line_archive import restore_extracts
from blotter.sources.readers import Paths, read_table
from blotter.sources.tables import period_paths

COLUMNS = ("date_occ",)

# The same report as SQL steps over a table named ``incidents``.
SQL_STEPS = (
    (
        "dates",
        "SELECT date_occ, count(*) AS crime_total FROM incidents GROUP BY date_occ",
    ),
    (
        "months",
        f"""SELECT {parse_year_month()} AS year_month, sum(crime_total) AS crime_total
            FROM dates GROUP BY ALL""",
    ),
    (
        "ranked",
        """SELECT left(year_month, 4) AS year, right(year_month, 2) AS month, crime_total,
                  rank() OVER (PARTITION BY left(year_month, 4) ORDER BY crime_total DESC)
                      AS ranking
           FROM months""",
    ),
    (
        "busiest",
        "SELECT * FROM ranked WHERE ranking <= 3 ORDER BY year, ranking, month",
    ),
)


def find_busiest_months(incidents: DataFrame, k: int = 3) -> DataFrame:
    """Return each year's months ranked 1 to ``k``. Invalid dates group under a null year and month."""
    # Date strings have low cardinality, so aggregate first to parse each one only once.
    date_counts = count_by(incidents, ["date_occ"], "crime_total")
    return rank_months(
        sum_by(date_counts, [f"{parse_year_month()} AS year_month"], "crime_total"), k
    )


def rank_months(counts: DataFrame, k: int = 3) -> DataFrame:
    """Rank months by ``crime_total`` within each year and keep the top ``k``, including ties."""
    return (
        counts.selectExpr(
            "left(year_month, 4) AS year",
            "right(year_month, 2) AS month",
            "crime_total",
        )
        .selectExpr(
            "*", "rank() OVER (PARTITION BY year ORDER BY crime_total DESC) AS ranking"
        )
        .filter(f"ranking <= {k}")
        .orderBy("year", "ranking", "month")
    )


def busiest_months_from_files(
    spark: SparkSession, paths: Paths, file_format: str = "parquet", k: int = 3
) -> DataFrame:
    """Run the report on incident files in ``parquet`` or ``csv`` format."""
    return find_busiest_months(
        read_table(spark, paths, INCIDENT_SCHEMA, file_format, COLUMNS), k
    )


def busiest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest months of each year in the period files."""
    return busiest_months_from_files(spark, period_paths(data_dir))


def busiest_months_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest months of each year in the raw CSV extracts."""
    return busiest_months_from_files(
        spark, restore_extracts(spark, data_dir).values(), "csv"
    )


def busiest_months_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report as SQL steps on both the period files and the CSV extracts."""
    sources = {
        "csv": restore_extracts(spark, data_dir).values(),
        "parquet": period_paths(data_dir),
    }
    results = {}
    for file_format, paths in sources.items():
        incidents = read_table(spark, paths, INCIDENT_SCHEMA, file_format, COLUMNS)
        results[file_format] = run_sql_steps(spark, {"incidents": incidents}, SQL_STEPS)
    return union_tagged(results)
