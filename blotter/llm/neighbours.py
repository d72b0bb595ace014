"""Approximate nearest-neighbour search by Euclidean distance, with early candidate pruning.

An inverted file (IVF) index assigns each vector to the list of its nearest centroid and stores it
randomly rotated, in column blocks. After the rotation, the leading dimensions give an unbiased
distance estimate, so a hypothesis test after each block can prune a candidate that is clearly too
far without reading its remaining dimensions (Gao and Long, 2023).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.sql import typed_literal
from blotter.llm.arrays import from_matrix, to_matrix
from blotter.operators.joins import equi_join
from blotter.settings import Limit
from blotter.workspace import checkpoint

# Target number of vectors, and of queries, in each shard scan.
SHARD_ROWS = Limit("spark.blotter.vectorShardRows", 2048)

_BLOCK_DIMENSIONS = 16
_SAMPLE_ROWS_PER_LIST = 16
_KMEANS_ROUNDS = 8
_CALIBRATION_QUERIES = 256
_CALIBRATION_NEIGHBOURS = 10
_RESULT_SCHEMA = "query_id bigint, id bigint, score double"


@dataclass(frozen=True)
class IndexLayout:
    """The rotation matrix, the list centroids, and the number of lists probed per query."""

    rotation: np.ndarray
    centres: np.ndarray
    probes: int

    @property
    def dimensions(self) -> int:
        return len(self.rotation)

    @property
    def blocks(self) -> dict[str, slice]:
        """The dimension slice of each stored block. The original vector replaces the last block."""
        ends = range(_BLOCK_DIMENSIONS, self.dimensions, _BLOCK_DIMENSIONS)
        return {f"rotated_{end}": slice(end - _BLOCK_DIMENSIONS, end) for end in ends}


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index whose ``rows`` have ``id``, ``vector``, ``list_no`` and one column per block."""

    layout: IndexLayout
    rows: DataFrame


def build_index(
    vectors: DataFrame,
    sample_rows: int = 16_384,
    recall: float = 0.98,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> VectorIndex:
    """Index every valid row, fitting the layout on a hash-based sample of ``sample_rows`` rows.

    The number of probed lists is calibrated to reach ``recall`` on the sample: few lists for
    clustered data, most for uniform data. A row is invalid if its key is null, or its vector is
    null, zero, not of the most common length, or has a null or non-finite component. Valid rows are
    deduplicated by key, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors, key, vector)
    dimension_counts = valid_vectors.groupBy(
        F.size("vector").alias("dimensions")
    ).count()
    dimensions, num_vectors = dimension_counts.orderBy(
        F.desc("count"), "dimensions"
    ).first() or (1, 0)
    deduplicated = checkpoint(_deduplicate_by_id(valid_vectors, dimensions))
    sample = (
        deduplicated.orderBy(F.xxhash64(F.lit(seed), "id"))
        .limit(sample_rows)
        .toArrow()["vector"]
    )
    layout = _fit_layout(
        to_matrix(sample, dimensions), num_vectors, recall, np.random.default_rng(seed)
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["vector"], dimensions)
            rotated = points @ layout.rotation
            list_ids = (
                _relative_squared_distances(points, layout.centres)
                .argmin(axis=1)
                .astype(np.int32)
            )
            batch = batch.append_column("list_no", pa.array(list_ids))
            for name, block in layout.blocks.items():
                batch = batch.append_column(name, from_matrix(rotated[:, block]))
            yield batch

    block_schema = "".join(f", {name} array<double>" for name in layout.blocks)
    indexed = deduplicated.mapInArrow(
        index_batches, f"id bigint, vector array<double>, list_no int{block_schema}"
    )
    return VectorIndex(layout, checkpoint(indexed))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    margin: float = 2.1,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The result has ``query_id``, ``rank``, ``key`` and ``score``. ``score`` is the exact distance
    between the original vectors, and ties go to the smaller key. A query never matches the row with
    its own key. Scanning the nearest list sets each query's search radius, which is used to prune
    the other probed lists. A query with fewer than ``k`` rows in its nearest list probes all lists.
    A larger ``margin`` prunes fewer candidates.

    Queries are validated and deduplicated like the index rows. Invalid queries and empty input
    return no rows. Neither side is broadcast: large lists and their queries are split into shards.
    """
    layout = index.layout
    valid_queries = _deduplicate_by_id(
        _filter_valid_vectors(queries, key, vector), layout.dimensions
    ).toDF("query_id", "vector")
    valid_queries = checkpoint(valid_queries)
    unbounded = valid_queries.withColumn("radius", F.lit(math.inf))
    initial_matches = checkpoint(
        _select_top_k(
            _scan_index(index, _assign_probe_lists(unbounded, layout, True), k, margin),
            k,
        )
    )

    radii = initial_matches.filter(f"rank = {k}").selectExpr(
        "query_id", "score AS radius"
    )
    bounded = equi_join(valid_queries, radii, ["query_id"], "left").fillna(
        math.inf, ["radius"]
    )
    extra_matches = _scan_index(
        index, _assign_probe_lists(bounded, layout, False), k, margin
    )
    top_k = _select_top_k(extra_matches.unionByName(initial_matches.drop("rank")), k)
    return top_k.select("query_id", "rank", F.col("id").alias(key), "score")


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int = 10, **columns: str
) -> float:
    """Return the recall@k of ``search`` against an exhaustive scan without pruning."""
    exhaustive_index = replace(
        index, layout=replace(index.layout, probes=len(index.layout.centres))
    )
    ground_truth = search(exhaustive_index, queries, k, math.inf, **columns).drop(
        "rank", "score"
    )
    retrieved = search(index, queries, k, **columns)
    recall = F.expr("coalesce(avg(int(rank IS NOT NULL)), 1D)")
    return (
        ground_truth.join(retrieved, ground_truth.columns, "left")
        .select(recall)
        .first()[0]
    )


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    typed = vectors.select(
        F.col(key).cast("bigint").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    return typed.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _deduplicate_by_id(valid_vectors: DataFrame, dimensions: int) -> DataFrame:
    filtered = valid_vectors.filter(f"size(vector) = {dimensions}")
    return filtered.groupBy("id").agg(F.min("vector").alias("vector"))


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return np.einsum("ij,ij->i", centroids, centroids) - 2 * points @ centroids.T


def _fit_layout(
    sample: np.ndarray, num_vectors: int, recall: float, rng: np.random.Generator
) -> IndexLayout:
    dimensions = sample.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions))).Q
    num_lists = min(math.isqrt(num_vectors), len(sample) // _SAMPLE_ROWS_PER_LIST)
    if num_lists < 2:
        return IndexLayout(rotation, np.zeros((1, dimensions)), 1)

    centroids = sample[-num_lists:]
    for _ in range(_KMEANS_ROUNDS):
        assignments = _relative_squared_distances(sample, centroids).argmin(axis=1)
        centroids = np.array(
            [
                sample[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    assignments = _relative_squared_distances(sample, centroids).argmin(axis=1)

    calibration_queries = sample[:_CALIBRATION_QUERIES]
    distances = _relative_squared_distances(calibration_queries, sample)
    np.fill_diagonal(distances, np.inf)
    neighbours = np.argpartition(distances, _CALIBRATION_NEIGHBOURS, axis=1)[
        :, :_CALIBRATION_NEIGHBOURS
    ]
    list_ranks = (
        _relative_squared_distances(calibration_queries, centroids)
        .argsort(axis=1)
        .argsort(axis=1)
    )
    required_probes = (
        np.take_along_axis(list_ranks, assignments[neighbours], axis=1) + 1
    )
    return IndexLayout(
        rotation, centroids, math.ceil(np.quantile(required_probes, recall))
    )


def _assign_probe_lists(
    queries: DataFrame, layout: IndexLayout, nearest_only: bool
) -> DataFrame:
    """Add the ``lists`` to scan: each query's nearest list, or its remaining probe lists."""

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["vector"], layout.dimensions)
            probe_orders = _relative_squared_distances(points, layout.centres).argsort(
                axis=1, kind="stable"
            )
            probe_lists = [
                (
                    order[:1]
                    if nearest_only
                    else order[1 : layout.probes if radius < math.inf else None]
                )
                for order, radius in zip(
                    probe_orders, batch["radius"].to_numpy(), strict=True
                )
            ]
            yield batch.append_column(
                "lists", pa.array(probe_lists, pa.list_(pa.int32()))
            )

    schema = "query_id bigint, vector array<double>, radius double, lists array<int>"
    return checkpoint(queries.mapInArrow(assign_lists, schema))


def _shard_count_expr(df: DataFrame, layout: IndexLayout) -> str:
    """Build SQL for the shard count of a row's list. The sample size bounds the number of lists."""
    list_sizes = dict(df.groupBy("list_no").count().collect())
    shard_size = SHARD_ROWS.value(df.sparkSession)
    shard_counts = [
        math.ceil(list_sizes.get(list_id, 0) / shard_size)
        for list_id in range(len(layout.centres))
    ]
    return f"{typed_literal(shard_counts, 'array<int>')}[list_no]"


def _scan_index(
    index: VectorIndex, queries: DataFrame, k: int, margin: float
) -> DataFrame:
    """Cogroup and scan each shard of a list with each shard of the queries that probe it."""
    layout = index.layout
    probes = queries.selectExpr(
        "query_id", "vector", "radius", "explode(lists) AS list_no"
    )
    num_row_shards = _shard_count_expr(index.rows, layout)
    num_query_shards = _shard_count_expr(probes, layout)
    index_rows = index.rows.filter(f"{num_query_shards} > 0").selectExpr(
        "*",
        f"pmod(hash(id), {num_row_shards}) AS row_shard",
        f"explode(sequence(0, {num_query_shards} - 1)) AS query_shard",
    )
    probes = probes.filter(f"{num_row_shards} > 0").selectExpr(
        "*",
        f"pmod(hash(query_id), {num_query_shards}) AS query_shard",
        f"explode(sequence(0, {num_row_shards} - 1)) AS row_shard",
    )
    group_keys = ["list_no", "row_shard", "query_shard"]
    cogrouped = index_rows.groupBy(*group_keys).cogroup(probes.groupBy(*group_keys))
    return cogrouped.applyInArrow(
        lambda row_shard, query_shard: _scan_shard(
            row_shard, query_shard, layout, k, margin
        ),
        _RESULT_SCHEMA,
    )


def _scan_shard(
    index_rows: pa.Table, queries: pa.Table, layout: IndexLayout, k: int, margin: float
) -> pa.Table:
    ids = index_rows["id"].to_numpy()
    vectors = to_matrix(index_rows["vector"], layout.dimensions)
    pruning_tests = [
        (
            block,
            to_matrix(index_rows[name], _BLOCK_DIMENSIONS),
            block.stop / layout.dimensions * (1 + margin / math.sqrt(block.stop)) ** 2,
        )
        for name, block in layout.blocks.items()
    ]
    query_ids = queries["query_id"].to_numpy()
    radii = queries["radius"].to_numpy()
    query_vectors = to_matrix(queries["vector"], layout.dimensions)
    # Rotated copies of a vector may differ by rounding, so even a zero radius needs a tolerance.
    squared_radii = radii**2 + 1e-20 * np.einsum(
        "ij,ij->i", query_vectors, query_vectors
    )

    counts = []
    neighbour_ids = [ids[:0]]
    scores = [radii[:0]]
    for query_idx, rotated in enumerate(query_vectors @ layout.rotation):
        candidates = np.flatnonzero(ids != query_ids[query_idx])
        partial_sq_distances = np.zeros(len(candidates))
        for block, columns, threshold_scale in (
            pruning_tests if radii[query_idx] < math.inf else ()
        ):
            diffs = columns[candidates] - rotated[block]
            partial_sq_distances += np.einsum("ij,ij->i", diffs, diffs)
            within_bound = (
                partial_sq_distances <= squared_radii[query_idx] * threshold_scale
            )
            candidates = candidates[within_bound]
            partial_sq_distances = partial_sq_distances[within_bound]
        distances = np.sqrt(
            np.square(vectors[candidates] - query_vectors[query_idx]).sum(axis=1)
        )
        top_k = np.lexsort((ids[candidates], distances))[:k]
        top_k = top_k[distances[top_k] <= radii[query_idx]]
        counts.append(len(top_k))
        neighbour_ids.append(ids[candidates[top_k]])
        scores.append(distances[top_k])
    columns = [
        np.repeat(query_ids, np.array(counts, int)),
        *map(np.concatenate, (neighbour_ids, scores)),
    ]
    return pa.table(columns, ["query_id", "id", "score"])


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = "row_number() OVER (PARTITION BY query_id ORDER BY score, id) AS rank"
    return candidates.selectExpr("*", rank).filter(f"rank <= {k}")
