"""Tests for shuffle volume and edge-case handling in near-repeat counting."""

import random
from datetime import date, timedelta
from unittest.mock import patch

import pytest
from blotter.settings import BROADCAST_BYTES
from blotter.spatial import near_repeats
from blotter.spatial.near_repeats import count_near_repeats
from tests.support import assert_same_rows, format_date, make_df

EVENT_SCHEMA = {"lat": "double", "lon": "double", "date_occ": "string"}


@pytest.fixture
def lone_incidents():
    """Return incidents far enough apart that each forms its own cluster."""
    rng = random.Random(0)
    days = (date(2015, 1, 1) + timedelta(offset) for offset in range(1000))
    return [(rng.uniform(45, 46), rng.uniform(7, 8), format_date(day)) for day in days]


def spy_on(module, name):
    return patch.object(module, name, wraps=getattr(module, name))


def test_indexes_only_events_in_clusters_crossing_search_radius(spark, lone_incidents):
    centre = (40.0, 7.0, format_date("2015-03-01"))
    boundary_events = [
        (lat, 7.0, format_date("2015-03-02")) for lat in (40.00224, 40.00226)
    ]
    with spy_on(near_repeats, "Pyramid") as pyramid_spy:
        counts = count_near_repeats(
            make_df(spark, [centre, *boundary_events, *lone_incidents], EVENT_SCHEMA)
        )
    indexed_df = pyramid_spy.call_args.args[0]
    assert indexed_df.count() == len(boundary_events)
    assert_same_rows(counts.filter("lat = 40").select("nearby_total"), [(1,)])


def test_counts_duplicate_incidents_and_ignores_invalid_rows(spark, any_limits):
    start = date(2015, 3, 1)
    end = date(2015, 3, 15)
    after_end = date(2015, 3, 16)
    # The first event's search radius ends at latitude 45.00225, between two events metres apart.
    events = [
        (45.0, start),
        (45.0, end),
        (45.00224, end),
        (45.00226, end),
        (45.0, after_end),
    ]
    valid_rows = [(lat, 7.0, format_date(day)) for lat, day in events]
    # Synthetic rows with missing or invalid dates and coordinates.
    invalid_rows = [(45.0, 7.0, None), (45.0, 7.0, "NOT KNOWN")]
    invalid_rows += [
        (*point, format_date(end)) for point in [(None, 7.0), (45.0, None), (0.0, 0.0)]
    ]

    counts = count_near_repeats(
        make_df(spark, (valid_rows + invalid_rows) * 2, EVENT_SCHEMA)
    )
    expected = [
        (45.0, 7.0, start, 2, 2, 2),
        (45.0, 7.0, end, 2, 2, 0),
        (45.00224, 7.0, end, 2, 0, 2),
        (45.00226, 7.0, end, 2, 0, 0),
        (45.0, 7.0, after_end, 2, 0, 0),
    ]
    assert_same_rows(counts, expected)
    assert_same_rows(count_near_repeats(make_df(spark, invalid_rows, EVENT_SCHEMA)), [])
