"""Column-level data profiling with exact statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from blotter.operators.rows import count_by, union_all
from blotter.sources.tables import load_periods
from blotter.workspace import create_literal_df


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts, plus min/max or maximum length, per table and column.

    All tables must have the same columns. Columns of a common type are unpivoted and counted in a
    single aggregation. Each column is read once, and only its distinct values are shuffled.
    """
    first_table = next(iter(tables.values()))
    combined = union_all(
        table.select(F.lit(index).alias("table_no"), "*")
        for index, table in enumerate(tables.values())
    )
    columns_by_type: dict[str, list[tuple[int, str]]] = {}
    for index, field in enumerate(first_table.schema):
        columns_by_type.setdefault(_common_type(field.dataType), []).append(
            (index, field.name)
        )
    profiles = union_all(
        _profile_columns_of_type(combined, columns, sql_type)
        for sql_type, columns in columns_by_type.items()
    )

    name_lookup = create_literal_df(
        first_table.sparkSession,
        [
            (*table, *column)
            for table in enumerate(tables)
            for column in enumerate(first_table.columns)
        ],
        {
            "table_no": "int",
            "source": "string",
            "column_no": "int",
            "column_name": "string",
        },
    )
    count_cols = ["rows_total", "null_values", "distinct_values"]
    all_profiles = name_lookup.join(profiles, ["table_no", "column_no"], "left").fillna(
        0, count_cols
    )
    return all_profiles.drop("table_no", "column_no")


def profile_incident_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each period file."""
    return profile_columns(load_periods(spark, data_dir))


def _common_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "bigint"
    return "double" if isinstance(data_type, NumericType) else "string"


def _profile_columns_of_type(
    df: DataFrame, columns: Sequence[tuple[int, str]], sql_type: str
) -> DataFrame:
    stack_args = ", ".join(
        f"{index}, CAST(`{name}` AS {sql_type})" for index, name in columns
    )
    unpivoted = df.selectExpr(
        "table_no", f"stack({len(columns)}, {stack_args}) AS (column_no, value)"
    )
    if sql_type == "string":
        number_expr = "CAST(NULL AS double)"
        length_expr = "length(value)"
    else:
        number_expr = "nanvl(CAST(value AS double), NULL)"
        length_expr = "CAST(NULL AS int)"
    return (
        count_by(unpivoted, unpivoted.columns, "copies")
        .groupBy("table_no", "column_no")
        .agg(
            F.expr("sum(copies) AS rows_total"),
            F.expr("sum(IF(value IS NULL, copies, 0)) AS null_values"),
            F.expr("count(value) AS distinct_values"),
            F.expr(f"min({number_expr}) AS min_number"),
            F.expr(f"max({number_expr}) AS max_number"),
            F.expr(f"max({length_expr}) AS max_length"),
        )
    )
