"""Add result columns to a caller's DataFrame without column name collisions."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from blotter.llm.arrays import iter_text_slices

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20


class PassthroughFrame:
    """Wrapper that passes a DataFrame's columns through an operator under temporary aliases.

    ``rows`` holds the aliased columns plus the named ``inputs``, so intermediate columns cannot
    collide with the caller's.
    """

    def __init__(self, df: DataFrame, **inputs: Column | str):
        self._names = {
            f"carried_{index}": name for index, name in enumerate(df.columns)
        }
        self.rows = df.select("*", *inputs.values()).toDF(*self._names, *inputs)

    def restore(self, df: DataFrame, results: Mapping[str, str]) -> DataFrame:
        """Restore the original columns and add ``results``, a mapping of name to SQL expression.

        A result replaces an original column of the same name, ignoring case.
        """
        result_columns = {
            name.lower(): F.expr(expr).alias(name) for name, expr in results.items()
        }
        restored_columns = [
            result_columns.pop(name.lower(), F.col(temp_name).alias(name))
            for temp_name, name in self._names.items()
        ]
        return df.select(*restored_columns, *result_columns.values())


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    With Spark's default, the copies of a batch use hundreds of megabytes of off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def map_text_columns(
    df: DataFrame, text_columns: list[str], schema: str, compute: Callable[..., tuple]
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``text_columns`` by an Arrow UDF.

    ``compute`` receives about a megabyte of rows at a time, as one Arrow array per text column
    with nulls replaced by empty strings, and returns one sequence per result column. No other
    columns leave the JVM.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, columns in iter_text_slices(*batch.flatten()):
                values = zip(compute(*columns), fields, strict=True)
                arrays = [pa.array(value, field.type) for value, field in values]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    inputs = [
        F.col(name).cast("string").alias(str(index))
        for index, name in enumerate(text_columns)
    ]
    result_struct = F.arrow_udf(process_batches, result_schema)(F.struct(*inputs))
    return df.withColumns({name: result_struct[name] for name in result_schema.names})
