"""Compare the siting jobs with brute-force reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from blotter.schemas import STATION_SCHEMA
from blotter.settings import INLINE_CENTROIDS, REGION_PRECINCTS
from blotter.siting.balancing import balance_precincts
from blotter.siting.coverage import choose_posts
from blotter.siting.median import find_median_sites
from blotter.siting.relocation import relocate_stations
from tests.awkward import EDGE_CASE_POINTS
from tests.geodesy import distance_km
from tests.support import assert_same_rows, configured, make_df, is_valid_location

POINT_SCHEMA = {"lat": "double", "lon": "double"}


def create_stations_df(spark, locations):
    rows = [
        (lon, lat, fid, f"D{fid}", None, fid)
        for fid, (lat, lon) in enumerate(locations, 1)
    ]
    return make_df(spark, rows[::-1], STATION_SCHEMA)


def generate_random_points(rng, count, lat=45.0, lon=7.0, degrees=0.1):
    return [
        (
            round(lat + rng.uniform(-degrees, degrees), 3),
            round(lon + rng.uniform(-degrees, degrees), 3),
        )
        for _ in range(count)
    ]


def grid_search_min_mean_km(points) -> float:
    """Find the minimum mean distance to the points using a coarse-to-fine grid search."""
    lats, lons = np.array(points).T
    candidates, step = np.array(points), 5.0
    offsets = np.mgrid[-4:5, -4:5].reshape(2, -1).T
    while step > 1e-7:
        means = distance_km(candidates[:, :1], candidates[:, 1:], lats, lons).mean(
            axis=1
        )
        candidates = candidates[means.argmin()] + offsets * step
        step = step * 0.7
        candidates = candidates[abs(candidates[:, 0]) <= 90]
    return means.min()


def test_median_sites_minimize_mean_distance(spark):
    rng = random.Random(0)
    areas = [
        [(45.0, 7.0)] * 3,
        [(45.0, 7.0), (45.1, 7.1)],
        generate_random_points(rng, 40),
        generate_random_points(rng, 30) + [(45.09, 7.09)] * 31,
        generate_random_points(rng, 30) + [(45.09, 7.09)] * 25,
        generate_random_points(rng, 20) + [(0.0, 7.0), (45.0, 0.0), (-30.0, -120.0)],
        [(45.0 + 0.01 * step**2, 7.0) for step in range(7)],
        [(45.0, 7.0)] * 50 + [(45.2, 7.3)] * 51,
        [(45.0, 7.0)] * 30 + [(45.2, 7.3)] * 30 + [(45.1, 7.2), (45.3, 7.1)],
        [(-16.5, 179.99), (-16.52, -179.98), (-16.47, -179.99), (-16.55, 179.9)],
        [(89.9, 0.0), (89.8, 120.0), (89.85, -120.0)],
        [(0.0, 7.0), (45.0, 0.0), (30.0, 70.0)],
        generate_random_points(rng, 20, lat=31, lon=-131)
        + [(-31.0, 131.0)] * 20
        + [(31.0, 0.0)],
    ]
    rows = [(area, *point) for area, points in enumerate(areas) for point in points]
    rows += [
        (0, *point) for point in EDGE_CASE_POINTS if not is_valid_location(*point)
    ] + [(None, 1.0, 1.0)]
    sites = sorted(
        find_median_sites(
            make_df(spark, rows, {"area": "int", **POINT_SCHEMA})
        ).collect()
    )

    for site, points in zip(sites, areas, strict=True):
        expected_mean_km = distance_km(
            site.site_lat, site.site_lon, *np.array(points).T
        ).mean()
        assert site.incidents_total == len(points)
        assert site.mean_km == pytest.approx(expected_mean_km, abs=1e-6)
        assert site.mean_km <= grid_search_min_mean_km(points) + 0.001


def test_join_based_relocation_matches_inline_centroids(spark):
    rng = random.Random(1)
    incidents = make_df(
        spark, [*generate_random_points(rng, 500), (48.0, 7.0)], POINT_SCHEMA
    )
    stations = create_stations_df(spark, generate_random_points(rng, 60) * 2)
    inline_df = relocate_stations(incidents, stations, iterations=3)
    with configured(spark, {INLINE_CENTROIDS.key: 0}):
        assert_same_rows(
            relocate_stations(incidents, stations, iterations=3), inline_df
        )


def test_relocation_matches_ten_reference_kmeans_iterations(spark):
    rng = random.Random(0)
    points = (
        generate_random_points(rng, 400)
        + [(45.05, 7.05)] * 200
        + [(46.0, 7.0), (47.0, 7.0), *EDGE_CASE_POINTS]
    )
    centroids = np.array(
        [(45.0, 7.0), (45.0, 7.0), (45.0813, 6.9207), (44.9511, 7.1003), (10.0, 10.0)]
    )
    stations = create_stations_df(spark, [*centroids, (95.0, 7.0)])

    scale = np.array([1, math.cos(math.radians(centroids[:, 0].mean()))])
    valid_points = np.array([point for point in points if is_valid_location(*point)])
    valid_points = valid_points[
        np.linalg.norm((valid_points[:, None] - centroids) * scale, axis=2).min(axis=1)
        <= 1
    ]
    for _ in range(10):
        nearest = np.linalg.norm(
            (valid_points[:, None] - centroids) * scale, axis=2
        ).argmin(axis=1)
        for index in set(nearest):
            centroids[index] = valid_points[nearest == index].mean(axis=0)
    expected = [
        (i + 1, *centroid, int((nearest == i).sum()))
        for i, centroid in enumerate(centroids)
    ]
    assert_same_rows(
        relocate_stations(make_df(spark, points, POINT_SCHEMA), stations), expected
    )


@pytest.mark.parametrize("degrees", [0.02, 0.1])
def test_posts_match_reference_greedy_max_coverage(spark, degrees):
    points = (
        generate_random_points(random.Random(0), 300, lat=-45, degrees=degrees)
        + EDGE_CASE_POINTS[:9]
    )
    cell_counts = Counter(
        (math.floor(lat * 200), math.floor(lon * 200))
        for lat, lon in points
        if is_valid_location(lat, lon) and distance_km(lat, lon, -45, 7) > 2
    )
    coverage = {
        a: {b for b in cell_counts if max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= 3}
        for a in cell_counts
    }
    expected, covered = [], set()
    while len(expected) < 10 and covered != set(cell_counts):
        gains = {
            cell: sum(cell_counts[neighbor] for neighbor in coverage[cell] - covered)
            for cell in sorted(cell_counts)
        }
        best = max(gains, key=gains.get)
        covered |= coverage[best]
        expected.append(
            (
                len(expected) + 1,
                *best,
                gains[best],
                sum(cell_counts[c] for c in covered),
            )
        )
    stations = create_stations_df(spark, [(-45.0, 7.0), (95.0, 7.0)])
    assert_same_rows(
        choose_posts(make_df(spark, points, POINT_SCHEMA), stations), expected
    )


def is_connected(cells: set) -> bool:
    visited, frontier = set(), [min(cells)]
    while frontier:
        row, column = frontier.pop()
        neighbors = {(row + dy, column + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)}
        frontier += neighbors & cells - visited
        visited |= neighbors & cells
    return visited == cells


def run_rebalance(spark, loads, stations, extra_rows=(), degrees=0.01):
    """Balance a grid of districts and return the plan by district and the cells by precinct."""
    rows = [
        (100 * row + column, 0.5 + row * degrees, 7 + column * degrees)
        for (row, column), load in loads.items()
        for _ in range(load)
    ]
    incidents = make_df(
        spark, [*rows, *extra_rows], {"district_no": "int", **POINT_SCHEMA}
    )
    locations = [
        (0.5 + row * degrees, 7 + column * degrees) for row, column in stations
    ]
    plan = balance_precincts(incidents, create_stations_df(spark, locations)).collect()
    precincts = {}
    for district in plan:
        if district.is_connected:
            precincts.setdefault(district.prec, set()).add(
                divmod(district.district_no, 100)
            )
    return {district.district_no: district for district in plan}, precincts


@pytest.mark.parametrize("region_precincts", [64, 2])
def test_precincts_are_balanced_connected_and_compact(spark, region_precincts):
    rng = random.Random(0)
    loads = {
        (row, column): rng.randint(3, 9) for row in range(12) for column in range(12)
    }
    stations = [(1.2, 1.1), (2.3, 5.6), (5.4, 2.7), (6.1, 6.3)]
    edge_case_rows = [
        (0, 0.0, 0.0),
        (0, 45.0, 0.0),
        (None, 0.5, 7.0),
        (9998, None, None),
        (9999, 30.0, 30.0),
    ]
    with configured(spark, {REGION_PRECINCTS.key: region_precincts}):
        plan, precincts = run_rebalance(spark, loads, stations, edge_case_rows)

    assert len(plan) == len(loads) + 2
    assert plan[9998].prec is None and not plan[9999].is_connected
    assert sum(map(len, precincts.values())) == len(loads)
    assert all(is_connected(cells) for cells in precincts.values())

    nearest_station_loads = Counter()
    for cell, load in loads.items():
        nearest_station_loads[
            min(stations, key=lambda station: math.dist(station, cell))
        ] += load
    balanced_loads = [
        sum(loads[cell] for cell in cells) for cells in precincts.values()
    ]
    assert max(nearest_station_loads.values()) > 3 * min(nearest_station_loads.values())
    assert len(balanced_loads) == 4 and max(balanced_loads) < 1.15 * min(balanced_loads)

    min_total_km = sum(
        1.11 * min(math.dist(station, cell) for station in stations) for cell in loads
    )
    assert (
        sum(plan[100 * row + column].distance_km for row, column in loads)
        < 1.25 * min_total_km
    )


def test_precincts_stay_connected_in_u_shaped_region(spark):
    u_shaped_cells = [(row, column) for row in range(8) for column in (0, 2)] + [(0, 1)]
    plan, precincts = run_rebalance(
        spark, dict.fromkeys(u_shaped_cells, 3), [(7, 0), (0, 1)], degrees=0.1
    )
    assert sum(map(len, precincts.values())) == len(u_shaped_cells)
    assert all(is_connected(cells) for cells in precincts.values())
    assert plan[700].prec != plan[702].prec


def test_large_districts_are_connected_and_overloaded_district_is_flagged(spark):
    loads = {(row, column): 3 for row in range(3) for column in range(4)} | {
        (0, 0): 200
    }
    plan, precincts = run_rebalance(
        spark, loads, [(0, 0), (2, 1), (0.5, 2.6)], degrees=0.3
    )
    assert sum(map(len, precincts.values())) == len(loads)
    assert not plan[0].is_even


@pytest.mark.parametrize("region_precincts", [64, 4])
def test_regions_share_target_load_excluding_overloaded_district(
    spark, region_precincts
):
    loads = {(row, column): 4 for row in range(8) for column in range(16)} | {
        (0, 0): 254
    }
    stations = [(row, column) for row in (1.4, 5.6) for column in (1.3, 5.4, 9.6, 13.7)]
    with configured(spark, {REGION_PRECINCTS.key: region_precincts}):
        plan, precincts = run_rebalance(spark, loads, stations)

    assert not plan.pop(0).is_even
    assert all(abs(row.precinct_total / (508 / 7) - 1) <= 0.15 for row in plan.values())
    assert all(row.is_even for row in plan.values())
    assert len(precincts) == 8 and all(
        is_connected(cells) for cells in precincts.values()
    )


def test_districts_move_across_region_boundary_to_less_loaded_precinct(spark):
    loads = {(row, column): 4 for row in range(3) for column in range(9)} | {
        (0, 4): 300
    }
    with configured(spark, {REGION_PRECINCTS.key: 2}):
        plan, precincts = run_rebalance(
            spark, loads, [(1, 0.9), (0, 3.9), (2, 4.6), (1, 7.1)]
        )

    assert precincts[plan.pop(4).prec] == {(0, 4)}
    assert {row.precinct_total for row in plan.values()} == {32, 36}
    assert all(is_connected(cells) for cells in precincts.values())


def test_region_split_avoids_distant_assignments_and_unused_stations(spark):
    loads = {(row, column): 3 for row in range(4) for column in (0, 1, 2, 90, 91, 92)}
    loads |= {(row, 3): 3 for row in range(4)}
    with configured(spark, {REGION_PRECINCTS.key: 2}):
        plan, precincts = run_rebalance(
            spark, loads, [(1, 1), (0, 90), (3, 91), (1, 92)]
        )

    assert max(row.distance_km for row in plan.values()) < 5
    assert {prec: len(cells) for prec, cells in precincts.items()} == {
        1: 16,
        2: 4,
        3: 4,
        4: 4,
    }
    assert not any(row.is_even for row in plan.values())
