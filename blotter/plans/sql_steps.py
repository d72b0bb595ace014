"""Run an ordered sequence of SQL steps as a single Spark query."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.schemas import INCIDENT_SCHEMA, Schema
from blotter.sources.line_archive import restore_files
from blotter.sources.readers import read_named_tables
from blotter.sources.tables import load, period_paths
from blotter.workspace import new_scratch_path

OFFENCES_BY_PRECINCT = """
SELECT area, offence_desc, count_if(is_period) AS period_total,
       count_if(NOT is_period) AS extract_total, count(DISTINCT report_no) AS reports_total,
       count_if(status_cd = 'AR') AS arrest_total, avg(IF(vict_age > 0, vict_age, NULL)) AS mean_age
FROM (SELECT *, true AS is_period FROM periods UNION ALL SELECT *, false FROM extracts)
GROUP BY area, offence_desc"""


def run_sql_steps(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    steps: Sequence[tuple[str, str]],
) -> DataFrame:
    """Run ``steps``, given as (name, query) pairs, and return the result of the last one.

    A step can reference the ``inputs`` and any earlier step by name. The steps are compiled into
    CTEs, so Spark optimises across them and no temporary view is left in the session.
    """
    if not steps:
        raise ValueError("at least one step is needed")
    names = [*inputs, *(name for name, _ in steps)]
    if invalid_names := [
        name for name in names if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII)
    ]:
        raise ValueError(f"not plain SQL names: {invalid_names}")
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"inputs and steps need different names: {names}")

    input_dfs = {f"input_{name}": df for name, df in inputs.items()}
    queries = {name: f"SELECT * FROM {{input_{name}}}" for name in inputs}
    for name, sql in steps:
        sql = sql.strip().removesuffix(";")
        queries[name] = sql.replace("{", "{{").replace("}", "}}") if input_dfs else sql
    ctes = ",\n".join(f"`{name}` AS (\n{query}\n)" for name, query in queries.items())
    return spark.sql(f"WITH {ctes}\nSELECT * FROM `{names[-1]}`", **input_dfs)


def query_files(
    spark: SparkSession,
    query: str,
    tables: Iterable[tuple[str, str]],
    schema: Schema | None = INCIDENT_SCHEMA,
) -> DataFrame:
    """Query Parquet or CSV files given as (table name, path) pairs, unioning paths that share a name."""
    return run_sql_steps(
        spark, read_named_tables(spark, tables, schema), [("_result", query)]
    )


def sql_over_period_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the period files and CSV extracts by precinct and offence using SQL."""
    extracts_path = new_scratch_path(spark, "extracts")
    restore_files(load(spark, data_dir, "incident_lines"), extracts_path)
    tables = [("periods", path) for path in period_paths(data_dir)]
    return query_files(
        spark, OFFENCES_BY_PRECINCT, [*tables, ("extracts", extracts_path)]
    )
