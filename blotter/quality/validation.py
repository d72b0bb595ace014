"""Validate incidents against the data quality rules that the reports rely on."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.concurrency import run_concurrently
from blotter.functions.codes import DESCENT_LABELS
from blotter.functions.dates import is_valid_hhmm, parse_year
from blotter.functions.geo import is_known_location
from blotter.functions.sql import quoted
from blotter.operators.joins import lookup_join
from blotter.operators.rows import count_by, union_tagged
from blotter.sources.snapshots import SnapshotTable
from blotter.sources.tables import load, load_periods
from blotter.workspace import new_scratch_path, create_literal_df

# Expected year range (inclusive) of each period file.
PERIOD_YEARS = {"2010s": (2010, 2019), "2020s": (2020, 9999)}

# Maps each rule name to a SQL predicate that is true for failing rows.
RULES = {
    "bad_date": "year IS NULL",
    "wrong_period": " OR ".join(
        f"(source = {quoted(period)} AND (year < {start_year} OR year > {end_year}))"
        for period, (start_year, end_year) in PERIOD_YEARS.items()
    ),
    "bad_time": f"NOT {is_valid_hhmm()}",
    "bad_point": f"{is_known_location()} IS NOT TRUE",
    "unknown_area": "has_station IS NULL",
    "unknown_descent": f"vict_descent NOT IN ({', '.join(map(quoted, DESCENT_LABELS))})",
}


def with_failed_rules(
    periods: Mapping[str, DataFrame], stations: DataFrame
) -> DataFrame:
    """Return every incident with its ``source`` period and ``failed_rules``, an array of rule names."""
    precincts = stations.selectExpr("prec AS area", "true AS has_station")
    rule_exprs = ", ".join(
        f"IF({predicate}, '{rule}', NULL)" for rule, predicate in RULES.items()
    )
    failed_rules_expr = f"array_remove(split(concat_ws(' ', {rule_exprs}), ' '), '')"
    incidents = union_tagged(periods)
    return (
        lookup_join(
            incidents, precincts.distinct(), ["area"], "left", sized_by=precincts
        )
        .selectExpr("*", f"{parse_year()} AS year")
        .selectExpr(
            "* EXCEPT (year, has_station)", f"{failed_rules_expr} AS failed_rules"
        )
    )


def validate(
    periods: Mapping[str, DataFrame], stations: DataFrame, output_dir: str
) -> DataFrame:
    """Split incidents into ``clean`` and ``quarantine`` snapshot tables under ``output_dir``.

    Returns ``rows_checked`` and ``rows_failed`` per period and rule, counted from the written
    tables. A row is quarantined once, even if it fails several rules.
    """
    spark = stations.sparkSession
    validated = with_failed_rules(periods, stations)
    clean_table = SnapshotTable(spark, f"{output_dir}/clean")
    quarantine_table = SnapshotTable(spark, f"{output_dir}/quarantine")
    outputs = {
        clean_table: validated.filter("size(failed_rules) = 0").drop("failed_rules"),
        quarantine_table: validated.filter("size(failed_rules) > 0"),
    }
    run_concurrently(spark, lambda table: table.overwrite(outputs[table]), outputs)

    written_rows = quarantine_table.read().unionByName(
        clean_table.read(), allowMissingColumns=True
    )
    outcome_counts = count_by(written_rows, ["source", "failed_rules"], "rows_total")
    zero_counts = create_literal_df(
        spark, [(period, [], 0) for period in periods], dict(outcome_counts.dtypes)
    )
    return (
        outcome_counts.union(zero_counts)
        .selectExpr("*", f"explode(array({', '.join(map(quoted, RULES))})) AS rule")
        .groupBy("source", "rule")
        .agg(
            F.expr("sum(rows_total) AS rows_checked"),
            F.expr(
                "sum(IF(array_contains(failed_rules, rule), rows_total, 0)) AS rows_failed"
            ),
        )
    )


def validate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incidents that fail validation and count the failures per period and rule."""
    stations = load(spark, data_dir, "stations")
    return validate(
        load_periods(spark, data_dir), stations, new_scratch_path(spark, "validated")
    )
