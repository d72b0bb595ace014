"""Helpers to union, filter, aggregate and deduplicate rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import parse_date_unchecked, is_valid_date
from blotter.functions.geo import is_known_location, grid_index

CELL_COLUMNS = ("cell_y", "cell_x")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, using the column names of the first."""
    return reduce(DataFrame.union, dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str = "source") -> DataFrame:
    """Union DataFrames, prepending a ``tag_col`` column with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def filter_valid_locations(df: DataFrame) -> DataFrame:
    """Keep rows whose ``lat`` and ``lon`` are a valid, known location."""
    return df.filter(is_known_location())


def filter_valid_dates(incidents: DataFrame) -> DataFrame:
    """Keep incidents with a valid ``date_occ`` and add the parsed date as ``occurred_on``."""
    return incidents.filter(is_valid_date()).withColumn(
        "occurred_on", F.expr(parse_date_unchecked())
    )


def with_map_cell(df: DataFrame) -> DataFrame:
    """Add the grid cell indices ``cell_y`` and ``cell_x`` from each row's coordinates."""
    return df.selectExpr(
        "*", f"{grid_index('lat')} AS cell_y", f"{grid_index('lon')} AS cell_x"
    )


def count_by(
    df: DataFrame, keys: Sequence[str], output_col: str = "incidents_total"
) -> DataFrame:
    """Count rows grouped by ``keys``, which are column names or aliased expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(F.expr(f"count(*) AS {output_col}"))


def sum_by(df: DataFrame, keys: Sequence[str], *value_cols: str) -> DataFrame:
    """Sum ``value_cols`` grouped by ``keys``, preserving the column names."""
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in value_cols]
    return df.groupBy(*map(F.expr, keys)).agg(*sum_exprs)


def fill_missing_months(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Sum ``value_col`` by ``key`` and ``month_start``, zero-filling the overall month range."""
    calendar = df.selectExpr(
        "sequence(min(month_start), max(month_start), INTERVAL 1 MONTH)"
    )
    zeros = (
        df.select(key).distinct().select(key, F.explode(calendar.scalar()), F.lit(0))
    )
    return sum_by(
        df.select(key, "month_start", value_col).union(zeros),
        [key, "month_start"],
        value_col,
    )


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by`` values.

    Ties are broken by the remaining columns, and nulls sort lowest. Unlike ``dropDuplicates``, the
    result does not depend on input order. With partial aggregation, each task shuffles only its
    top row per key. ``count_as`` names an optional column for the input row count per key.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    sort_exprs = [f"{expr} AS precedence_{i}" for i, expr in enumerate(order_by)]
    aggregated = df.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join([*sort_exprs, *non_key_cols])})) AS best"),
        F.expr("count(*) AS rows_total"),
    )
    output_cols = [name if name in keys else f"best.{name}" for name in df.columns]
    return aggregated.selectExpr(
        *output_cols, *([f"rows_total AS {count_as}"] if count_as else [])
    )
