"""Upsample and downsample documents so that each source gets its share of a training mix."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.sql import double
from blotter.llm.columns import PassthroughFrame
from blotter.operators.joins import equi_join, choose_join_strategy
from blotter.operators.ordered import with_global_row_number
from blotter.workspace import checkpoint


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    num_words = F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(num_words, F.lit(0)).cast("bigint")


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3), source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in sort order, nulls last."""
    sources = documents.select(F.col(source).alias("source")).distinct()
    weights_expr = f"array({', '.join(map(double, cycle))})"
    numbered = with_global_row_number(sources, ["source IS NULL", "source"], "place")
    return numbered.selectExpr(
        "source", f"{weights_expr}[int((place - 1) % {len(cycle)})] AS weight"
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seeds: Sequence[int] = range(16),
    keep_unused: bool = False,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Resample documents by source weight, returning one row per sampled copy.

    Adds ``size``, ``source_size``, ``target`` and ``copy_no``. ``weights`` has the columns
    ``source`` and ``weight``. A total of ``budget`` times the sum of ``size`` (by default the word
    count of ``text``) is allocated to the sources by weight. Each ``target`` is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed to the other sources.

    A document is emitted floor(rate) times, where rate is target / source size, and once more if
    a hash of its key is below the fractional part of the rate. Each source uses the seed in
    ``seeds`` whose sample size is closest to its target, which matters for small sources. Sampling
    is deterministic.

    With ``keep_unused``, an unsampled document is kept as one row with a null ``copy_no``. A null
    source is treated as a regular source. A null size counts as 0, and a source with zero size or
    no positive weight gets no copies. Duplicate rows are all counted, and rows with equal or null
    keys get the same random draw. Empty input gives empty output. Documents are shuffled only if
    there are too many sources to broadcast, in which case skewed sources are salted.
    """
    size = F.greatest((word_count() if size is None else size).cast("bigint"), F.lit(0))
    passthrough = PassthroughFrame(documents, key=key, source=source, size=size)
    sizes = checkpoint(passthrough.rows.select("key", "source", "size"))
    rates = _compute_sampling_rates(sizes, weights, budget, max_repeats)
    join = choose_join_strategy(rates, copies=2)
    sampling_plans = checkpoint(
        _select_best_seeds(join(sizes, rates, ["source"], null_safe=True), seeds)
    )

    num_copies = f"int(floor(rate)) + int({_needs_extra_copy('seed')})"
    copy_numbers = F.expr(f"IF({num_copies} > 0, sequence(1, {num_copies}), NULL)")
    mixed = join(
        passthrough.rows, sampling_plans, ["source"], null_safe=True
    ).withColumn(
        "copy_no",
        F.explode_outer(copy_numbers) if keep_unused else F.explode(copy_numbers),
    )
    output_columns = ("size", "source_size", "target", "copy_no")
    return passthrough.restore(mixed, {name: name for name in output_columns})


def _needs_extra_copy(seed: str) -> str:
    uniform = f"shiftrightunsigned(xxhash64({seed}, key), 11) / {double(2**53)}"
    return f"({uniform} < rate - floor(rate))"


def _compute_sampling_rates(
    sizes: DataFrame, weights: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = checkpoint(
        equi_join(source_sizes, weights, ["source"], "left", null_safe=True).selectExpr(
            "source",
            "source_size",
            "greatest(nanvl(weight, 0D), 0D) AS weight",
            f"source_size * {double(max_repeats)} AS ceiling",
        )
    )
    target = (
        f"least(ceiling, weight * {double(_solve_size_per_weight(sources, budget))})"
    )
    rate = f"coalesce(try_divide({target}, source_size), 0D)"
    return sources.selectExpr(
        "source", "source_size", f"{target} AS target", f"{rate} AS rate"
    )


def _solve_size_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the size per unit of weight by water-filling, until no more sources reach their cap."""
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = f"ceiling <= weight * {double(size_per_weight)}"
        num_capped, remaining_budget, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"sum(source_size) * {double(budget)} - sum(IF({is_capped}, ceiling, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def _select_best_seeds(sizes_with_rates: DataFrame, seeds: Sequence[int]) -> DataFrame:
    remaining_target = "target - floor(rate) * source_size"
    seed_errors = [
        f"struct(abs(sum(IF({_needs_extra_copy(f'{seed}L')}, size, 0)) - ({remaining_target})), {seed}L AS seed)"
        for seed in seeds
    ]
    best_seed = F.expr(f"array_min(array({', '.join(seed_errors)})).seed AS seed")
    return sizes_with_rates.groupBy("source", "source_size", "target", "rate").agg(
        best_seed
    )
