"""Pack pieces of tokenized documents into training sequences with little padding."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.sql import typed_literal
from blotter.llm.columns import PassthroughFrame
from blotter.llm.cutting_stock import plan_bins, build_size_classes
from blotter.operators.joins import equi_join, lookup_join
from blotter.settings import SHUFFLE_PARTITIONS
from blotter.workspace import checkpoint, create_literal_df

_SLOT_SCHEMA = dict.fromkeys(
    ["size_class", "first_rank", "end_rank", "first_sequence", "bins"], "bigint"
)


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, max_size_classes: int = 256
) -> DataFrame:
    """Add a contiguous, zero-based ``sequence_id`` and each piece's ``offset`` in that sequence.

    Only the ``length`` histogram, at most ``capacity`` rows, is collected to the driver. Lengths
    are rounded up into at most ``max_size_classes`` classes and packed by solving a cutting-stock
    problem. Pieces are then ranked within each class and assigned to that class's slots in the
    cutting patterns. Pieces are never split.

    Duplicate rows are treated as separate pieces, and equal lengths are ranked by a hash of their
    input position. A row whose length is null or outside 1 to ``capacity`` gets nulls. Empty input
    gives empty output.
    """
    passthrough = PassthroughFrame(pieces, length=F.col("length").cast("bigint"))
    numbered = checkpoint(
        passthrough.rows.withColumn("piece_no", F.monotonically_increasing_id())
    )
    lengths = numbered.select("piece_no", "length").filter(
        f"length BETWEEN 1 AND {capacity}"
    )
    lengths = checkpoint(lengths)
    histogram = np.array(sorted(lengths.groupBy("length").count().collect()), np.int64)
    sizes, demand = build_size_classes(*histogram.reshape(-1, 2).T, max_size_classes)

    class_by_length = typed_literal(
        np.searchsorted(sizes, np.arange(capacity + 1)).tolist(), "array<bigint>"
    )
    ranked = _rank_within_class(
        lengths.withColumn("size_class", F.expr(f"{class_by_length}[int(length)]"))
    )
    slots = _build_slots(pieces.sparkSession, plan_bins(sizes, demand, capacity))
    in_rank_range = "rank >= first_rank AND rank < end_rank"
    assignments = equi_join(
        ranked, F.broadcast(slots), ["size_class"], condition=in_rank_range
    ).selectExpr(
        "piece_no",
        "length",
        "first_sequence + (rank - first_rank) % bins AS sequence_id",
    )
    offset = "sum(length) OVER (PARTITION BY sequence_id ORDER BY length DESC, piece_no) - length"
    assignments = checkpoint(
        assignments.selectExpr("piece_no", "sequence_id", f"{offset} AS offset")
    )
    packed = lookup_join(numbered, assignments, ["piece_no"], "left")
    return passthrough.restore(
        packed, {"sequence_id": "sequence_id", "offset": "offset"}
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, piece ``offsets`` and padded ``ids``.

    A sequence is padded to ``capacity``, unless its token count is a power of two.
    """
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(
            F.expr("sum(length) AS n_tokens"),
            F.expr(
                "sort_array(collect_list(struct(offset, string(ids) AS ids))) AS parts"
            ),
        )
    )
    pad_length = f"IF(bit_count(n_tokens) = 1, 0, int({capacity} - n_tokens))"
    pad_token = f"string(X'{pad_id.to_bytes(4, 'little').hex()}')"
    padded_ids = (
        f"binary(array_join(parts.ids, '') || repeat({pad_token}, {pad_length}))"
    )
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "parts.offset AS offsets", f"{padded_ids} AS ids"
    )


def _rank_within_class(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each size class, salting the classes to handle skew."""
    num_salts = SHUFFLE_PARTITIONS.value(pieces.sparkSession)
    salted = pieces.selectExpr("*", f"pmod(xxhash64(piece_no), {num_salts}) AS salt")
    offset_expr = (
        "sum(count) OVER (PARTITION BY size_class ORDER BY salt) - count AS before"
    )
    salt_offsets = (
        salted.groupBy("size_class", "salt")
        .count()
        .selectExpr("size_class", "salt", offset_expr)
    )
    local_rank = (
        "row_number() OVER (PARTITION BY size_class, salt ORDER BY xxhash64(piece_no))"
    )
    with_offsets = salted.join(salt_offsets, ["size_class", "salt"])
    return with_offsets.withColumn("rank", F.expr(f"before + {local_rank} - 1"))


def _build_slots(spark: SparkSession, plan: list[tuple[np.ndarray, int]]) -> DataFrame:
    """Map per-class rank ranges to each pattern's sequences. The class count bounds the output."""
    rows, first_sequence, next_rank = [], 0, {}
    for pattern, num_bins in plan:
        for size_class in np.flatnonzero(pattern).tolist():
            first_rank = next_rank.get(size_class, 0)
            next_rank[size_class] = first_rank + int(pattern[size_class]) * num_bins
            rows.append(
                (
                    size_class,
                    first_rank,
                    next_rank[size_class],
                    first_sequence,
                    num_bins,
                )
            )
        first_sequence += num_bins
    return create_literal_df(spark, rows, _SLOT_SCHEMA)
