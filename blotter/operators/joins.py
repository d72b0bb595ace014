"""Equi-joins that broadcast based on measured size and otherwise salt hot keys.

The join ``keys`` must have the same names and types on both sides, and no other column names may
overlap. The result keeps the left side's keys. ``condition`` is an additional SQL join predicate.
``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Duplicate keys on the right multiply
rows, as in SQL.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from blotter.operators.skew import build_hot_key_predicate
from blotter.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS

# Any function with the same signature as ``equi_join``.
Join = Callable[..., DataFrame]

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_SALT = "join_salt"
_STREAM_SALT_BUCKETS = 16
_WORD_BYTES = 8

# Spark's estimates are based on file sizes. They apply only to these plan nodes and are rough.
_ROW_PRESERVING_NODES = ("LogicalRelation", "Project", "SubqueryAlias", "Union")
_ESTIMATE_MARGIN = 16


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str | None = None,
    null_safe: bool = False,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Broadcast ``right`` if it is small enough; otherwise use ``shuffle_join``.

    The size check evaluates ``right`` one extra time. If that is expensive, checkpoint it first,
    or pass a cheaper DataFrame that is at least as large as ``right`` in ``sized_by``.
    """
    join_fn = choose_join_strategy(right if sized_by is None else sized_by)
    return join_fn(left, right, keys, how, condition, null_safe)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` have at least one match in ``right``."""
    keys_df = right.select(*keys)
    return lookup_join(left, keys_df.distinct(), keys, "left_semi", sized_by=keys_df)


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` have no match in ``right``."""
    keys_df = right.select(*keys)
    return lookup_join(left, keys_df.distinct(), keys, "left_anti", sized_by=keys_df)


def choose_join_strategy(right: DataFrame, copies: int = 1) -> Join:
    """Choose a broadcast or shuffle join for a right side up to ``copies`` times this size.

    Lets a job reuse a single size check across several joins.
    """
    return _broadcast_join if fits_broadcast(right, copies) else shuffle_join


def shuffle_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Sort-merge join two large DataFrames, salting hot keys to handle skew on the left side.

    For each hot key, left rows are salted and right rows are replicated to every salt bucket. The
    salt is derived from the source partition ID. This distributes even exact duplicates and,
    unlike a random salt, is deterministic across task retries. A stream cannot be sampled, so all
    its keys are treated as hot, with a small number of salt buckets.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    if left.isStreaming:
        is_hot, num_salts = "true", _STREAM_SALT_BUCKETS
    else:
        is_hot = build_hot_key_predicate(left, keys)
        num_salts = SHUFFLE_PARTITIONS.value(left.sparkSession)
    if is_hot:
        left = left.withColumn(
            _SALT, F.expr(f"IF({is_hot}, spark_partition_id() % {num_salts}, 0)")
        )
        explode_salts = f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0)))"
        right = right.withColumn(_SALT, F.expr(explode_salts))
        keys = [*keys, _SALT]
    return equi_join(left, right.hint("merge"), keys, how, condition, null_safe).drop(
        _SALT
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join on ``keys``, letting Spark choose the strategy. With ``null_safe``, null keys match."""
    right_aliases = {key: f"right_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    predicates = [
        f"{key} {equality_op} {alias}" for key, alias in right_aliases.items()
    ]
    if condition:
        predicates.append(f"({condition})")
    joined = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(" AND ".join(predicates)), how
    )
    return joined.drop(*right_aliases.values())


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Return whether the uncompressed size times ``copies`` is below the broadcast threshold.

    Runs one Spark job, unless the plan's size estimate already far exceeds the threshold.
    """
    threshold = BROADCAST_BYTES.value(df.sparkSession)
    if _estimate_scan_bytes(df) * copies > threshold * _ESTIMATE_MARGIN:
        return False
    size_exprs = [
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    ]
    [(total_bytes,)] = df.selectExpr(
        f"sum({_WORD_BYTES}L + {' + '.join(size_exprs)})"
    ).collect()
    return (total_bytes or 0) * copies < threshold


def _estimate_scan_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a row-preserving file scan, or 0 for any other plan."""
    query_execution = df._jdf.queryExecution()
    stack = [query_execution.analyzed()]
    while stack:
        node = stack.pop()
        if node.nodeName() not in _ROW_PRESERVING_NODES:
            return 0
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
    return int(query_execution.optimizedPlan().stats().sizeInBytes())


def _broadcast_join(
    left: DataFrame, right: DataFrame, *arguments, **options
) -> DataFrame:
    return equi_join(left, F.broadcast(right), *arguments, **options)


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        field_sizes = [
            _byte_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        ]
        return f"{2 * _WORD_BYTES} + {' + '.join(field_sizes)}"
    if isinstance(data_type, StringType | BinaryType):
        return f"{_WORD_BYTES} + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType):
        element_size = _byte_size_sql("element", data_type.elementType)
        total_size = (
            f"aggregate({expr}, 0L, (total, element) -> total + {element_size})"
        )
        return f"{2 * _WORD_BYTES} + coalesce({total_size}, 0)"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _byte_size_sql(f"map_entries({expr})", ArrayType(entry_type))
    return str(_WORD_BYTES)
