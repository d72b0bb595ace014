"""Window computations over groups that are too large for one task.

A window function sends each group to a single task. ``OrderedGroups`` range-partitions skewed
groups into consecutive *blocks*, evaluates the window within each block, and then adjusts each
block with the carry-over from the preceding blocks of its group. The block count is bounded by the
number of hot keys plus shuffle partitions, so the carry-over values are small enough to broadcast.
Without hot keys the plan is a plain window.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from blotter.operators.joins import equi_join
from blotter.operators.rows import count_by
from blotter.operators.skew import build_hot_key_predicate
from blotter.settings import SHUFFLE_PARTITIONS
from blotter.workspace import checkpoint

_BLOCK_COLUMN = "block_no"

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33

# Fewer rows than this do not justify the overhead of another task.
_SMALL_BLOCK_ROWS = 5000

# Match Spark's sample size per range partition, capped at a total that one task can sort.
_SAMPLES_PER_BLOCK = 300
_MAX_SAMPLE_ROWS = 1_000_000


def trailing_sum_sql(
    value_expr: str, keys: Sequence[str], step_col: str, lookback: int
) -> str:
    """Build SQL that sums ``value_expr`` per group over the preceding 1 to ``lookback`` steps.

    ``step_col`` must hold integers. Spark recomputes a sliding frame for every row but updates an
    expanding frame incrementally, so this takes the difference of two expanding frames.
    """

    def cumulative_sum_sql(offset: int) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {offset} PRECEDING"
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {step_col} {frame}"
        return f"coalesce(sum({value_expr}) OVER ({window}), 0)"

    return f"({cumulative_sum_sql(1)} - {cumulative_sum_sql(lookback + 1)})"


def with_global_row_number(
    rows: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Sort by the ``order_by`` expressions, nulls first, and add consecutive row numbers from 1.

    The result is sorted both across and within partitions. Tied rows may span several partitions,
    so heavily duplicated rows do not skew a single task. Each evaluation of the result repeats
    the sort and may number tied rows differently.

    ``rows`` is computed once. ``repartitionByRange`` would compute it a second time for sampling,
    and its partition sizes could only be counted after the shuffle.
    """
    observation = Observation()
    rows = rows.withColumn("origin_no", F.spark_partition_id())
    checkpointed = checkpoint(rows.observe(observation, F.expr("count(*) AS total")))
    row_count = observation.get["total"]
    num_blocks = partitions or min(
        SHUFFLE_PARTITIONS.value(rows.sparkSession), row_count // _SMALL_BLOCK_ROWS + 2
    )
    bucketed = _with_range_blocks(
        checkpointed, [*order_by, "origin_no"], num_blocks, row_count
    ).drop("origin_no")
    sizes = dict(bucketed.groupBy(_BLOCK_COLUMN).count().collect())
    offsets = accumulate(
        (sizes.get(block, 0) for block in range(max(sizes, default=0))), initial=0
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_BLOCK_COLUMN}]"
    )
    row_number_expr = (
        f"{offset_expr} + monotonically_increasing_id() % {_IDS_PER_PARTITION} + 1"
    )
    return (
        bucketed.repartitionById(num_blocks, _BLOCK_COLUMN)
        .sortWithinPartitions(*map(F.expr, order_by))
        .withColumn(output_col, F.expr(row_number_expr))
        .drop(_BLOCK_COLUMN)
    )


def _with_range_blocks(
    rows: DataFrame, order_by: Sequence[str], num_blocks: int, row_count: int
) -> DataFrame:
    """Assign each row to one of ``num_blocks`` ranges of ``order_by`` with similar row counts.

    Range boundaries are estimated from a sample. Poor boundaries affect performance, not ordering.
    """
    rows = rows.withColumn(_BLOCK_COLUMN, F.lit(0))
    if num_blocks == 1 or row_count == 0:
        return rows
    sort_key = (
        f"struct({', '.join(f'{expr} AS term_{i}' for i, expr in enumerate(order_by))})"
    )
    # Match the field nullability of the boundaries to avoid casting the key in every comparison.
    [(_, key_type)] = rows.selectExpr(sort_key).dtypes
    rows = rows.selectExpr("*", f"CAST({sort_key} AS {key_type}) AS sort_key")

    sample_size = min(num_blocks * _SAMPLES_PER_BLOCK, _MAX_SAMPLE_ROWS, row_count)
    boundary_expr = (
        f"get(sampled_keys, (bigint(size(sampled_keys)) * place - 1) DIV {num_blocks})"
    )
    [(boundaries_json,)] = (
        rows.sample(sample_size / row_count, seed=0)
        .selectExpr("sort_array(collect_list(sort_key)) AS sampled_keys")
        .selectExpr(
            f"to_json(transform(sequence(1, {num_blocks - 1}), place -> {boundary_expr}))"
        )
        .collect()
    )
    boundaries = F.from_json(F.lit(boundaries_json), f"array<{key_type}>")

    # Binary search for the number of boundaries below each row's sort key.
    block = F.col(_BLOCK_COLUMN)
    for step in (2**power for power in reversed(range((num_blocks - 1).bit_length()))):
        above_boundary = F.col("sort_key") > F.get(boundaries, block + (step - 1))
        rows = rows.withColumn(
            _BLOCK_COLUMN, F.when(above_boundary, block + step).otherwise(block)
        )
    return rows.drop("sort_key")


class OrderedGroups:
    """Skew-aware window operations, partitioned by ``keys`` and sorted by the ``order_by`` columns.

    Null keys are grouped like any other value. The ``add_`` methods add one column each and can be
    chained; ``rows()`` returns the result. Hot keys are detected in ``sized_by`` if given, which
    may be a cheaper DataFrame with the same keys.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sized_by: DataFrame | None = None,
    ):
        self._keys = list(keys)
        self._order = ", ".join(order_by)
        self._block = list(keys)
        self._hot = None
        self._rows = rows
        if is_hot := build_hot_key_predicate(
            rows if sized_by is None else sized_by, keys
        ):
            hot_df = rows.filter(is_hot).repartitionByRange(*keys, *order_by)
            self._hot = checkpoint(
                hot_df.withColumn(_BLOCK_COLUMN, F.spark_partition_id())
            )
            self._rows = (
                rows.filter(f"NOT {is_hot}")
                .withColumn(_BLOCK_COLUMN, F.lit(0))
                .union(self._hot)
            )
            self._block.append(_BLOCK_COLUMN)

    def rows(self) -> DataFrame:
        return self._rows.drop(_BLOCK_COLUMN)

    def add_running_total(self, value_expr: str, output_col: str) -> "OrderedGroups":
        """Add the cumulative sum of ``value_expr`` within each group, including the current row."""
        self._add(
            output_col,
            f"sum({value_expr}) OVER ({self._in_block} ROWS UNBOUNDED PRECEDING)",
        )
        if self._hot is not None:
            block_stats = self._hot.groupBy(*self._block).agg(
                F.expr(f"sum({value_expr}) AS subtotal")
            )
            carry_expr = f"sum(subtotal) OVER ({self._across_blocks}) - subtotal"
            self._correct(
                output_col,
                f"{output_col} + coalesce(carried, 0)",
                block_stats,
                carry_expr,
            )
        return self

    def add_previous(self, output_col: str, *columns: str) -> "OrderedGroups":
        """Add a struct of the previous row's sort columns and ``columns``, or null if none."""
        row_struct = f"struct({', '.join([self._order, *columns])})"
        self._add(output_col, f"lag({row_struct}) OVER ({self._in_block})")
        if self._hot is not None:
            block_stats = self._hot.groupBy(*self._block).agg(
                F.expr(f"max({row_struct}) AS last_entry")
            )
            carry_expr = f"lag(last_entry) OVER ({self._across_blocks})"
            self._correct(
                output_col, f"coalesce({output_col}, carried)", block_stats, carry_expr
            )
        return self

    def add_recent_count(
        self, step_col: str, lookback: int, output_col: str
    ) -> "OrderedGroups":
        """Add a rolling count of the group's rows in the preceding 1 to ``lookback`` steps.

        ``step_col`` must be the first ``order_by`` column and hold integers.
        """
        self._add(output_col, trailing_sum_sql("1", self._block, step_col, lookback))
        if self._hot is not None:
            step_counts = count_by(self._hot, [*self._block, step_col], "subtotal")
            group_sum = trailing_sum_sql("subtotal", self._keys, step_col, lookback)
            block_sum = trailing_sum_sql("subtotal", self._block, step_col, lookback)
            carry_expr = f"nullif({group_sum} - {block_sum}, 0)"
            self._correct(
                output_col,
                f"{output_col} + coalesce(carried, 0)",
                step_counts,
                carry_expr,
                step_col,
            )
        return self

    def add_run_number(self, state: str, output_col: str) -> "OrderedGroups":
        """Add a 1-based run number that increments whenever ``state`` changes within a group."""
        self._rows = self._numbered_runs(self._rows, state, output_col)
        if self._hot is not None:
            numbered = self._numbered_runs(self._hot, state, output_col)
            block_stats = numbered.groupBy(*self._block).agg(
                F.expr(f"min_by(struct({state}), {output_col}) AS first_state"),
                F.expr(f"max_by(struct({state}), {output_col}) AS last_state"),
                F.expr(f"max({output_col}) AS runs"),
            )
            continues_run = (
                f"first_state <=> lag(last_state) OVER ({self._across_blocks})"
            )
            block_stats = block_stats.selectExpr(
                "*", f"runs - IF({continues_run}, 1, 0) AS new_runs"
            )
            carry_expr = f"sum(new_runs) OVER ({self._across_blocks}) - runs"
            self._correct(
                output_col,
                f"{output_col} + coalesce(carried, 0)",
                block_stats,
                carry_expr,
            )
        return self

    @property
    def _in_block(self) -> str:
        return f"PARTITION BY {', '.join(self._block)} ORDER BY {self._order}"

    @property
    def _across_blocks(self) -> str:
        return f"PARTITION BY {', '.join(self._keys)} ORDER BY {_BLOCK_COLUMN}"

    def _add(self, output_col: str, expr: str) -> None:
        self._rows = self._rows.withColumn(output_col, F.expr(expr))

    def _correct(
        self,
        output_col: str,
        expr: str,
        block_stats: DataFrame,
        carry_expr: str,
        *extra_keys: str,
    ) -> None:
        join_keys = [*self._block, *extra_keys]
        carry_df = block_stats.selectExpr(
            *join_keys, f"{carry_expr} AS carried"
        ).filter("carried IS NOT NULL")
        joined = equi_join(
            self._rows, F.broadcast(carry_df), join_keys, "left", null_safe=True
        )
        self._rows = joined.withColumn(output_col, F.expr(expr)).drop("carried")

    def _numbered_runs(self, rows: DataFrame, state: str, output_col: str) -> DataFrame:
        continues_run = (
            f"struct({state}) <=> lag(struct({state})) OVER ({self._in_block})"
        )
        run_starts = rows.withColumn(output_col, F.expr(f"IF({continues_run}, 0, 1)"))
        run_number_expr = (
            f"sum({output_col}) OVER ({self._in_block} ROWS UNBOUNDED PRECEDING)"
        )
        return run_starts.withColumn(output_col, F.expr(run_number_expr))
