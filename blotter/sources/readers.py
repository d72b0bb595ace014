"""Read CSV or Parquet files as tables, matched to a schema by column position.

Header spelling varies between extracts from different years (``AREA `` and ``AREA``), so columns
are never matched by name.
"""

import os
from codecs import BOM_UTF8
from collections.abc import Iterable, Sequence
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from blotter.concurrency import run_concurrently
from blotter.functions import csv
from blotter.functions.text import (
    INFERRED_TYPES,
    normalize_column_name,
    parse_as_type,
    narrowest_type_index,
)
from blotter.operators.joins import lookup_join
from blotter.operators.rows import union_all
from blotter.schemas import Schema, to_ddl
from blotter.sources.files import read_first_lines
from blotter.workspace import create_literal_df

Paths = str | os.PathLike | Iterable[str | os.PathLike]

# Up to this many fields, extracting each one is cheaper than splitting the whole line.
_FEW_FIELDS = 4

# File types accepted for each declared type. Schema inference stores string codes as integers.
_COMPATIBLE_TYPES = {
    "int": NumericType,
    "bigint": NumericType,
    "double": NumericType,
    "string": StringType | IntegralType,
    "timestamp_ltz": TimestampType,
}


def read_table(
    spark: SparkSession,
    paths: Paths,
    schema: Schema,
    file_format: str = "parquet",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read all or selected ``columns`` of CSV or Parquet files as one table, keeping duplicates."""
    readers = {"parquet": read_parquet, "csv": read_csv}
    if file_format not in readers:
        raise ValueError(
            f"file_format must be one of {sorted(readers)}, not {file_format!r}"
        )
    return readers[file_format](spark, paths, schema, columns)


def read_named_tables(
    spark: SparkSession, tables: Iterable[tuple[str, str]], schema: Schema | None = None
) -> dict[str, DataFrame]:
    """Read ``(name, path)`` pairs into one table per name, unioning its paths by column position.

    Each path's format, Parquet or CSV, is detected from its first file. Without a ``schema``,
    column names and types are inferred from the files.
    """
    paths: dict[str, dict[str, list[str]]] = {}
    for name, path in tables:
        first_lines = read_first_lines(
            spark, spark.read.text(str(path)).inputFiles()[:1]
        ).values()
        file_format = (
            "parquet"
            if any(line.startswith(b"PAR1") for line in first_lines)
            else "csv"
        )
        paths.setdefault(name, {}).setdefault(file_format, []).append(str(path))

    def read_group(file_format: str, group: list[str]) -> DataFrame:
        if schema:
            return read_table(spark, group, schema, file_format)
        if file_format == "csv":
            return read_csv_inferred(spark, group)
        return union_all(map(spark.read.parquet, group))

    return {
        name: union_all(starmap(read_group, groups.items()))
        for name, groups in paths.items()
    }


def read_parquet(
    spark: SparkSession,
    paths: Paths,
    schema: Schema,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read Parquet datasets as one table, ignoring extra trailing columns.

    A dataset is rejected if it has too few columns or a column is incompatible with its declared
    type, since either indicates that its columns are misaligned.
    """
    paths = _to_path_list(paths)
    # Reading each dataset's schema triggers a separate small Spark job.
    file_schemas = run_concurrently(
        spark, lambda path: _validate_file_schema(spark, path, schema), paths
    )
    paths_by_schema: dict[StructType, list[str]] = (
        {} if paths else {StructType.fromDDL(to_ddl(schema)): []}
    )
    for path, file_schema in zip(paths, file_schemas, strict=True):
        paths_by_schema.setdefault(file_schema, []).append(path)

    casts = [
        f"try_cast({name} AS {schema[name]}) AS {name}" for name in columns or schema
    ]
    return union_all(
        spark.read.schema(file_schema).parquet(*group).toDF(*schema).selectExpr(*casts)
        for file_schema, group in paths_by_schema.items()
    )


def read_csv(
    spark: SparkSession,
    paths: Paths,
    schema: Schema,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read CSV files with a header and one record per line as one typed table.

    Missing, empty and unparsable fields are null, and extra fields are ignored.
    """
    return parse_records(read_record_lines(spark, paths), schema, columns)


def read_csv_inferred(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read CSV files and infer their shared schema, using the same parsing rules as ``read_csv``.

    Column names come from the first header of the first path, converted to snake case. Each column
    gets the narrowest type that fits all its values.
    """
    headers = _read_headers(read_split_lines(spark, _to_path_list(paths)[0]))
    header = next((line for _, line in sorted(headers.items()) if line), b"")
    fields = csv.split_raw_fields(_to_sql_literal(header))
    [(names,)] = spark.sql(
        f"SELECT transform({fields}, field -> {normalize_column_name(csv.unquote_field('field'))})"
    ).collect()

    lines = read_record_lines(spark, paths)
    string_schema = {f"field_{index}": "string" for index in range(len(names))}
    type_index_exprs = (
        f"coalesce(max({narrowest_type_index(name)}), -1)" for name in string_schema
    )
    type_indices = (
        parse_records(lines, string_schema).selectExpr(*type_index_exprs).first()
    )
    schema = {
        name: INFERRED_TYPES[index]
        for name, index in zip(string_schema, type_indices, strict=True)
    }
    return parse_records(lines, schema).toDF(*names)


def read_record_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return the ``raw_line`` of every line that is neither blank nor equal to its file's header.

    The files are scanned once. If they all have the same header, it is dropped by a plain filter.
    """
    lines = read_split_lines(spark, paths)
    records = lines.select("file", "raw_line").filter(f"NOT {csv.is_blank('raw_line')}")
    headers = _read_headers(lines)
    if len(distinct_headers := set(headers.values()) or {b""}) == 1:
        return records.filter(
            f"NOT {_is_header(_to_sql_literal(*distinct_headers))}"
        ).select("raw_line")
    headers_df = create_literal_df(
        spark, headers.items(), {"file": "string", "header": "binary"}
    )
    is_header = _is_header("string(header)")
    return lookup_join(records, headers_df, ["file"], "left_anti", is_header).select(
        "raw_line"
    )


def parse_records(
    lines: DataFrame, schema: Schema, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace ``raw_line`` with all or selected typed ``columns`` parsed from it."""
    columns = list(columns or schema)
    other_columns = [name for name in lines.columns if name != "raw_line"]
    if len(columns) > _FEW_FIELDS:
        # A generator blocks predicate pushdown, so the line is parsed only once.
        parsed = lines.selectExpr(
            *other_columns, f"inline(array({csv.parse_record('raw_line', schema)}))"
        )
        return parsed.select(*other_columns, *columns)
    field_exprs = {
        name: csv.field_at("raw_line", list(schema).index(name)) for name in columns
    }
    casts = [
        f"{parse_as_type(expr, schema[name])} AS {name}"
        for name, expr in field_exprs.items()
    ]
    return lines.selectExpr(*other_columns, *casts)


def read_split_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read every ``raw_line`` with its ``file`` and the starting byte offset of its ``split``.

    A task reads a split sequentially, so ``monotonically_increasing_id`` orders its lines. Lines
    end in LF or CRLF. A lone CR is kept as data; by default Spark would split the record there.
    """
    return spark.read.text(_to_path_list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS raw_line",
    )


def _validate_file_schema(spark: SparkSession, path: str, schema: Schema) -> StructType:
    file_schema = spark.read.parquet(path).schema
    if missing := list(schema)[len(file_schema) :]:
        raise ValueError(
            f"{path} has {len(file_schema)} columns and lacks {', '.join(missing)}"
        )
    read_schema = StructType()
    for column, (name, data_type) in zip(file_schema, schema.items(), strict=False):
        # Read TIMESTAMP_NTZ as UTC; a cast would use the session time zone.
        is_ntz = isinstance(column.dataType, TimestampNTZType)
        read_schema.add(column.name, TimestampType() if is_ntz else column.dataType)
        if not isinstance(
            read_schema[-1].dataType, _COMPATIBLE_TYPES.get(data_type, DataType)
        ):
            raise ValueError(
                f"{path} has {column.simpleString()} in the place of {name}:{data_type}"
            )
    return read_schema


def _read_headers(lines: DataFrame) -> dict[str, bytes]:
    first_lines = read_first_lines(lines.sparkSession, lines.inputFiles())
    return {
        file: line.removeprefix(BOM_UTF8).removesuffix(b"\r")
        for file, line in first_lines.items()
    }


def _to_sql_literal(line: bytes) -> str:
    return f"string(X'{line.hex()}')"


def _is_header(header: str) -> str:
    # The reader drops a byte order mark at the start of a file, but not before a repeated header.
    return rf"(raw_line = {header} OR raw_line = concat('\ufeff', {header}))"


def _to_path_list(paths: Paths) -> list[str]:
    return (
        [str(paths)]
        if isinstance(paths, str | os.PathLike)
        else [str(path) for path in paths]
    )
