"""Check that estimates match exact results within their stated error bounds."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from blotter.estimates.addresses import find_frequent_addresses
from blotter.estimates.distances import estimate_mean_from_sample, estimate_quantiles
from blotter.estimates.distinct_points import (
    estimate_distinct_points,
    build_point_sketches,
)
from blotter.schemas import STATION_SCHEMA
from tests.awkward import EDGE_CASE_POINTS
from tests.geodesy import distance_km
from tests.support import format_date, make_df, is_valid_location

# Maps each precinct to (division, incident count).
PRECINCTS = {
    1: ("BIG", 2000),
    2: ("BIG", 1001),
    3: (None, 100),
    4: ("FEW", 12),
    5: ("ONE", 1),
}


@pytest.fixture(scope="module")
def city(spark):
    """Return incidents, stations, and the exact sorted distances for each division."""
    rng = random.Random(0)
    incidents = [
        (1, *point) for point in EDGE_CASE_POINTS if not is_valid_location(*point)
    ] + [(None, 45.0, 7.0)]
    for area, (_, count) in PRECINCTS.items():
        incidents += sorted(
            (area, 45 + rng.choice([0.01, rng.random() / 5]), 7.0) for _ in range(count)
        )
    lats_by_division = {}
    for area, lat, lon in incidents:
        if area and is_valid_location(lat, lon):
            lats_by_division.setdefault(PRECINCTS[area][0], []).append(lat)
    stations = [
        (7.0, 45.0, area, division, None, area)
        for area, (division, _) in PRECINCTS.items()
    ]
    return (
        make_df(spark, incidents, {"area": "int", "lat": "double", "lon": "double"}),
        make_df(spark, [*stations, (7.0, 99.0, 9, "NOWHERE", None, 1)], STATION_SCHEMA),
        {
            division: np.sort(distance_km(np.array(lats), 7, 45, 7))
            for division, lats in lats_by_division.items()
        },
    )


def test_quantile_rank_error_is_within_half_percent(city):
    *tables, exact = city
    rows = estimate_quantiles(*tables).collect()
    assert Counter(row.division for row in rows) == dict.fromkeys(exact, 4)
    for row in rows:
        distances = exact[row.division]
        total = len(distances)
        min_rank = max(math.floor((row.percentile / 100 - 0.005) * total), 1)
        max_rank = min(math.ceil((row.percentile / 100 + 0.005) * total), total)
        assert row.incidents_total == total
        assert (
            distances[min_rank - 1] - 1e-6
            <= row.distance_km
            <= distances[max_rank - 1] + 1e-6
        )


def test_samples_have_exact_size_and_accurate_standard_error(city, any_limits):
    *tables, exact = city
    rows = {row.division: row for row in estimate_mean_from_sample(*tables).collect()}
    sizes = {
        division: (row.incidents_total, row.sample_total)
        for division, row in rows.items()
    }
    assert sizes == {
        "BIG": (3001, 301),
        None: (100, 30),
        "FEW": (12, 12),
        "ONE": (1, 1),
    }
    for division, row in rows.items():
        true_error = exact[division].std() * math.sqrt(
            1 / row.sample_total - 1 / row.incidents_total
        )
        assert row.standard_error == pytest.approx(true_error, rel=0.35)
        assert row.mean_km == pytest.approx(
            exact[division].mean(), abs=1e-6 + 4 * true_error
        )


def test_merging_stored_sketches_counts_shared_points_once(spark):
    rng = random.Random(0)
    incidents = [
        (rng.randint(1, 2), rng.randint(2015, 2016), rng.randrange(30_000))
        for _ in range(60_000)
    ]
    incidents += [(3, 2015, 5)] * 20_000
    rows = [
        {
            "area": area,
            "date_occ": format_date(f"{year}-01-01"),
            "lat": point / 1000,
            "lon": 1.0,
        }
        for area, year, point in incidents
    ]
    rows += [
        rows[0] | override
        for override in ({"area": None}, {"date_occ": "x"}, {"lat": 91.0})
    ]
    sketches = build_point_sketches(make_df(spark, rows)).checkpoint()
    assert sketches.selectExpr("max(length(sketch))").first()[0] < 17_000

    estimates = estimate_distinct_points(sketches).collect()
    assert len(estimates) == 5 + 3 + 2 + 1
    for row in estimates:
        points = [
            p
            for area, year, p in incidents
            if row.area in (area, None) and row.year in (year, None)
        ]
        assert row.incidents_total == len(points)
        assert row.points_estimate == pytest.approx(len(set(points)), rel=0.05)


@pytest.mark.parametrize("shuffled", [False, True])
def test_frequent_address_counts_stay_within_error_bound_on_sketch_overflow(
    spark, shuffled
):
    rng = random.Random(0)
    exact_counts = {
        f"{count} éLM ST": count for count in [*range(100, 700, 20), 15_000]
    }
    exact_counts |= {f"{number} OAK RD": 1 + number % 3 for number in range(12_000)}
    formatters = [str.lower, lambda key: f" {key.replace(' ', '   ')} ", str]
    addresses = [
        rng.choice(formatters)(key)
        for key, count in exact_counts.items()
        for _ in range(count)
    ]
    total = len(addresses)
    addresses += [None, "", "  "] * 5000
    if shuffled:
        rng.shuffle(addresses)

    df = make_df(spark, [(address,) for address in addresses], {"address": "string"})
    estimates = dict(
        find_frequent_addresses(df, least_share=0.01, error_share=0.004).collect()
    )
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.006 * total
        assert abs(estimate - exact_counts[key]) <= 0.004 * total
