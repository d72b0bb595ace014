import math
import random
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest

from blotter import settings
from blotter.operators.components import connected_components
from blotter.operators.joins import equi_join, fits_broadcast, lookup_join, shuffle_join
from blotter.operators.kmeans import fit_kmeans
from blotter.operators.ordered import OrderedGroups, with_global_row_number
from blotter.operators.ranking import compute_exact_stats, top_k_per_group
from blotter.operators.rows import greatest_per_key
from tests.geodesy import distance_km
from tests.support import (
    TINY_LIMITS,
    assert_same_rows,
    configured,
    make_df,
    jobs_of,
    get_executed_plan,
    rows_of,
)

POINT_SCHEMA = {"lat": "double", "lon": "double"}
SITE_SCHEMA = {"site_lat": "double", "site_lon": "double", "site": "int"}


def partition_sizes(df) -> list[int]:
    partition_ids = df.selectExpr("spark_partition_id() AS partition_no")
    return [
        row["count"] for row in partition_ids.groupBy("partition_no").count().collect()
    ]


def random_points(rng, count: int, degrees: float) -> list[tuple]:
    """Generate random points near the North Pole, the antimeridian and the equator."""
    points = [
        (90 - rng.random() * degrees, rng.uniform(-180, 180)) for _ in range(count)
    ]
    for lat, lon in [(-60, 180), (0, 0)]:
        for _ in range(count):
            wrapped_lon = (lon + rng.uniform(-degrees, degrees) + 180) % 360 - 180
            points.append((lat + rng.uniform(-degrees, degrees), wrapped_lon))
    return points


def pairwise_distances(points, sites):
    return distance_km(*np.array(points).T[:, :, None], *np.array(sites).T[:2, None, :])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_join_strategies_return_same_rows(spark, how, null_safe):
    left = [
        (key, row_id)
        for row_id, key in enumerate([1] * 40 + [None] * 20 + [2, 3, 4] * 2)
    ]
    left = make_df(spark, left, {"key": "int", "a": "int"})
    right = make_df(
        spark, [(1, 1), (1, 2), (None, 3), (2, 4), (9, 5)], {"key": "int", "b": "int"}
    )
    expected = rows_of(equi_join(left, right, ["key"], how, "a % 7 != b", null_safe))
    assert_same_rows(
        lookup_join(left, right, ["key"], how, "a % 7 != b", null_safe), expected
    )
    with configured(spark, TINY_LIMITS):
        assert_same_rows(
            lookup_join(left, right, ["key"], how, "a % 7 != b", null_safe), expected
        )


def test_lookup_join_broadcasts_only_below_threshold(spark):
    left = spark.range(10)
    wide_df = spark.range(3).selectExpr(
        "id", "array(struct(repeat('x', 1000))) AS notes"
    )
    with configured(spark, {settings.BROADCAST_BYTES.key: 2000}):
        assert fits_broadcast(left) and not fits_broadcast(left, copies=100)
        assert "BroadcastHashJoin" in get_executed_plan(
            lookup_join(left, wide_df.select("id"), ["id"])
        )
        assert "SortMergeJoin" in get_executed_plan(lookup_join(left, wide_df, ["id"]))


def test_broadcast_size_check_scans_large_files_only_when_filtered(spark, tmp_path):
    spark.range(50_000).selectExpr("xxhash64(id) AS id").write.parquet(
        f"{tmp_path}/ids"
    )
    df = spark.read.parquet(f"{tmp_path}/ids")
    with configured(spark, {settings.BROADCAST_BYTES.key: 2000}):
        with jobs_of(spark) as jobs:
            assert not fits_broadcast(df.union(df).selectExpr("id AS key"))
        assert not jobs
        assert fits_broadcast(df.filter("id % 1000 = 0"))


def test_shuffle_join_distributes_duplicate_rows_across_partitions(spark):
    with configured(spark, TINY_LIMITS | {"spark.sql.shuffle.partitions": 16}):
        skewed_df = spark.range(0, 1600, 1, 16).selectExpr(
            "CAST(id < 0 AS bigint) AS id"
        )
        sizes = partition_sizes(shuffle_join(skewed_df, spark.range(5), ["id"]))
    assert sum(sizes) == 1600
    assert max(sizes) <= 500


def test_greatest_per_key_returns_full_row_regardless_of_input_order(spark):
    rows = [(1, 5, "a"), (1, 5, None), (1, None, "z"), (1, 4, "y"), (None, 1, "n")]
    for input_rows in (rows, rows[::-1]):
        df = make_df(
            spark, input_rows, {"key": "int", "version": "int", "note": "string"}
        )
        deduplicated_df = greatest_per_key(df, ["key"], ["version"], count_as="rows")
        assert_same_rows(deduplicated_df, [(1, 5, "a", 4), (None, 1, "n", 1)])


def test_global_row_number_is_ordered_and_splits_ties_across_partitions(spark):
    values = [5] * 600 + [None] * 20 + list(range(180))
    random.Random(0).shuffle(values)
    df = make_df(spark, [(value,) for value in values], {"value": "int"}).repartition(8)
    numbered_df = with_global_row_number(df, ["value"], "row_no", partitions=8)
    sorted_values = sorted(values, key=lambda value: -1 if value is None else value)
    assert rows_of(numbered_df) == list(zip(sorted_values, range(1, 801), strict=True))
    assert max(partition_sizes(numbered_df)) < 300


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("double", [None, -math.inf, -1e-300, 0.0, 0.1 + 0.2, math.inf, math.nan]),
        ("string", [None, "", "\n", '"', "'", "\\", "é", "😀"]),
    ],
)
def test_global_row_number_orders_and_evenly_partitions_edge_case_values(
    spark, kind, values
):
    rows = [
        (value, pos) for pos, value in enumerate([v for v in values for _ in "ab"], 1)
    ]
    df = make_df(spark, rows[::-1], {"value": kind, "place": "int"})
    numbered_df = with_global_row_number(
        df, ["value", "place + 1"], "row_no", partitions=len(rows)
    )
    assert rows_of(numbered_df.select("place", "row_no")) == [
        (pos, pos) for _, pos in rows
    ]
    assert partition_sizes(numbered_df) == [1] * len(rows)


def test_ordered_groups_match_reference_implementation(spark, any_limits):
    rng = random.Random(0)
    keys = ["hot"] * 300 + [None] * 60 + ["same"] * 200 + list("abcabca")
    rows = [
        (
            key,
            rng.choice([9, rng.randrange(40)]),
            row_id,
            None if key == "same" else rng.choice([1, None]),
        )
        for row_id, key in enumerate(keys)
    ]
    expected = []
    for key in set(keys):
        group = sorted((row for row in rows if row[0] == key), key=lambda row: row[1:3])
        run_ids = [
            i
            for i, (_, run) in enumerate(groupby(group, lambda r: r[3]), 1)
            for _ in run
        ]
        for pos, row in enumerate(group):
            running_total = sum(preceding[2] for preceding in group[: pos + 1])
            recent_count = sum(1 <= row[1] - other[1] <= 10 for other in group)
            expected.append(
                (
                    row[2],
                    running_total,
                    group[pos - 1][2] if pos else None,
                    recent_count,
                    run_ids[pos],
                )
            )

    df = make_df(
        spark, rows, {"key": "string", "day": "int", "id": "int", "state": "int"}
    )
    groups = (
        OrderedGroups(df, ["key"], ["day", "id"])
        .add_running_total("id", "total")
        .add_previous("previous")
        .add_recent_count("day", 10, "recent")
        .add_run_number("state", "run")
    )
    assert_same_rows(
        groups.rows().select("id", "total", "previous.id", "recent", "run"), expected
    )


def test_window_over_skewed_group_uses_multiple_partitions(spark):
    with configured(spark, TINY_LIMITS | {"spark.sql.shuffle.partitions": 16}):
        skewed_df = spark.range(1600).selectExpr("id < 0 AS key", "id")
        totals = (
            OrderedGroups(skewed_df, ["key"], ["id"])
            .add_running_total("1", "total")
            .rows()
        )
        assert max(partition_sizes(totals.checkpoint())) <= 500


def test_top_k_keeps_ties_and_leaves_rank_gaps(spark, any_limits):
    rows = [("a", n) for n in (9, 8, 7, 7, 6)] + [(None, n) for n in (9, 8, 8, 7)]
    top_df = top_k_per_group(
        make_df(spark, rows, {"key": "string", "n": "int"}), ["key"], "n", 3
    )
    expected_a = [("a", 9, 1), ("a", 8, 2), ("a", 7, 3), ("a", 7, 3)]
    assert_same_rows(top_df, [*expected_a, (None, 9, 1), (None, 8, 2), (None, 8, 2)])


@pytest.mark.parametrize("bin_width", [0.01, 1000])
def test_quantiles_are_exact_regardless_of_bin_width(spark, any_limits, bin_width):
    rng = random.Random(0)
    groups = {
        "one": [2.5],
        None: [rng.choice([1.0, rng.gauss(0, 2)]) for _ in range(300)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    quantiles = {"low": Fraction(1, 10), "middle": Fraction(1, 2), "all": Fraction(1)}
    expected = [
        (key, len(values), np.mean(values), max(values))
        + tuple(
            sorted(values)[math.ceil(q * len(values)) - 1] for q in quantiles.values()
        )
        for key, values in groups.items()
    ]
    df = make_df(spark, rows, {"key": "string", "value": "double"})
    assert_same_rows(
        compute_exact_stats(df, ["key"], "value", quantiles, bin_width), expected
    )


def test_connected_components_handles_long_paths_stars_and_self_loops(
    spark, any_limits
):
    shuffled = random.Random(0).sample(range(1000, 1150), 150)
    edges = [(node, node + 1) for node in range(-100, 200)]
    edges += list(zip(shuffled, shuffled[1:], strict=False))
    edges += [(2100, leaf) for leaf in range(2000, 2100)] * 2 + [(5000, 5000)]
    expected = [(node, -100) for node in range(-100, 201)]
    expected += [(node, 1000) for node in shuffled] + [
        (node, 2000) for node in range(2000, 2101)
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, {"a": "bigint", "b": "bigint"})),
        expected,
    )


@pytest.mark.parametrize("idle_centres", [1, 80])
def test_kmeans_breaks_ties_by_index_and_preserves_empty_cluster_centres(
    spark, idle_centres
):
    points = make_df(
        spark, [(0.0, 3), (2.0, 1), (5.0, 1)], {"x": "double", "weight": "int"}
    )
    clusters = fit_kmeans(
        points, ["x"], [(1,), (3,)] + [(99,)] * idle_centres, 1, "weight"
    )
    assert clusters.centres == [(0.5,), (5.0,)] + [(99,)] * idle_centres
    assert clusters.weights == [4, 1] + [0] * idle_centres
