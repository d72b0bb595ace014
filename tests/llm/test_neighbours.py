import math

import numpy as np
import pytest

from blotter.llm.neighbours import build_index, measure_recall, search
from blotter.llm.queries import nearest_vectors, read_table
from tests.llm.corpus import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, vectors, query_ids):
    """Return recall@10 against a brute-force search, asserting that scores and ranks are exact."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    hits = 0
    for query_id in query_ids:
        distances = dict(
            zip(ids, np.linalg.norm(matrix - vectors[query_id], axis=1), strict=True)
        )
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        assert all(
            row.score == pytest.approx(distances[row.vec_id], rel=1e-12) for row in rows
        )
        ground_truth = sorted(
            (distances[vec_id], vec_id) for vec_id in vectors if vec_id != query_id
        )[:10]
        hits += len(
            {vec_id for _, vec_id in ground_truth} & {row.vec_id for row in rows}
        )
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize("separation", [0, 5])
def test_recall_on_uniform_and_clustered_vectors(spark, large_strategies, separation):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 70))
    points += separation * np.tile(rng.normal(size=(30, 70)), (50, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, list(vectors.items()), VECTOR_SCHEMA)
    index = build_index(vectors_df, sample_rows=1000)
    results = search(index, vectors_df.filter("vec_id % 25 = 0")).collect()
    assert compute_recall(results, vectors, range(0, 1500, 25)) >= 0.95
    assert [row.vec_id for row in sorted(results)[:10]] == list(range(3, 33, 3))
    assert not separation or index.layout.probes < len(index.layout.centres) / 2


def test_ignores_invalid_and_duplicate_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (1, [0.0, -1.0]),
        (1, [0.0, -1.0]),
        (3, [1e30, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 5000,
    ]
    rows += [*enumerate(invalid_vectors, 4), (None, [1.0, 0.0])]
    vectors = with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    index = build_index(vectors)
    queries = vectors.filter("NOT vec_id IN (1, 2, 3)")
    expected = [(0, 1, 1, math.sqrt(2)), (0, 2, 2, math.sqrt(2)), (0, 3, 3, 1e30)]
    assert sorted(search(index, queries).collect()) == expected
    assert measure_recall(index, queries) == 1


def test_empty_input_returns_empty_result(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert search(build_index(empty_df), empty_df).isEmpty()


def test_recall_on_sample_data(spark, sample_dir):
    embeddings = read_table(spark, sample_dir, "embeddings")
    vectors = dict(embeddings.select("vec_id", "embedding").collect())
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert (
        compute_recall(nearest_vectors(spark, sample_dir).collect(), vectors, query_ids)
        >= 0.9
    )
