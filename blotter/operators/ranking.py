"""Per-group ranks, summary statistics and exact quantiles. Null is a valid grouping key."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.sql import double
from blotter.operators.joins import lookup_join
from blotter.operators.ordered import OrderedGroups
from blotter.operators.rows import count_by
from blotter.workspace import checkpoint


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    k: int,
    output_col: str = "ranking",
) -> DataFrame:
    """Return the rows ranked 1 to ``k`` in each group by descending ``count_col``.

    Ties share a rank and leave a gap, as in SQL ``RANK``. Only distinct counts are ranked, and
    counts that sum to n have fewer than sqrt(2n) distinct values. This avoids shuffling a whole
    group to one task, regardless of its size or number of ties.
    """
    df = checkpoint(df)
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {count_col} DESC"
    ranks = (
        count_by(df, [*keys, count_col], "tied")
        .selectExpr(
            *keys, count_col, f"sum(tied) OVER ({window}) - tied + 1 AS {output_col}"
        )
        .filter(f"{output_col} <= {k}")
        .withColumn(output_col, F.expr(f"CAST({output_col} AS int)"))
    )
    return lookup_join(df, checkpoint(ranks), [*keys, count_col], null_safe=True)


def quantile_position(quantile: Fraction, count_expr: str) -> str:
    """Build SQL for ``ceil(quantile * count_expr)`` using integer arithmetic."""
    return f"(({count_expr} * {quantile.numerator} + {quantile.denominator - 1}) DIV {quantile.denominator})"


def compute_exact_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    bin_width: float,
) -> DataFrame:
    """Compute ``rows_total``, ``mean``, ``largest`` and the named quantiles for each group.

    ``value_col`` must be non-null. Quantile ``q`` is the value at position ``ceil(q * rows_total)``
    in ascending order. To avoid sorting whole groups, the first pass builds a histogram to locate
    the bin containing each position, and the second sorts only the values in those bins. Choose a
    ``bin_width`` that splits the value range into thousands of bins.
    """
    binned = df.selectExpr(
        *keys, value_col, f"floor({value_col} / {double(bin_width)}) AS bin"
    )
    window = f"PARTITION BY {', '.join(keys)}"
    positions = {
        name: quantile_position(q, "rows_total") for name, q in quantiles.items()
    }
    target_bins = checkpoint(
        binned.groupBy(*keys, "bin")
        .agg(
            F.expr("count(*) AS size"),
            F.expr(f"sum({value_col}) AS subtotal"),
            F.expr(f"max({value_col}) AS top"),
        )
        .selectExpr(
            "*",
            f"sum(size) OVER ({window} ORDER BY bin) - size AS rows_below",
            f"sum(size) OVER ({window}) AS rows_total",
            f"sum(subtotal) OVER ({window}) / sum(size) OVER ({window}) AS mean",
            f"max(top) OVER ({window}) AS largest",
        )
        .filter(
            " OR ".join(
                f"{pos} - rows_below BETWEEN 1 AND size" for pos in positions.values()
            )
        )
        .drop("size", "subtotal", "top")
    )
    candidates = lookup_join(binned, target_bins, [*keys, "bin"], null_safe=True)
    value_counts = checkpoint(count_by(candidates, candidates.columns, "size"))
    ordered = OrderedGroups(
        value_counts, [*keys, "bin"], [value_col]
    ).add_running_total("size", "reached")
    quantile_exprs = [
        F.expr(
            f"min({value_col}) FILTER (WHERE rows_below + reached >= {pos}) AS {name}"
        )
        for name, pos in positions.items()
    ]
    return (
        ordered.rows()
        .groupBy(*keys, "rows_total", "mean", "largest")
        .agg(*quantile_exprs)
    )
