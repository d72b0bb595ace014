import math
import random
from datetime import date, timedelta
from itertools import combinations, product

import numpy as np
import pytest

from blotter.patterns.district_types import cluster_districts
from blotter.patterns.method_sets import find_frequent_method_sets
from tests.support import assert_same_rows, format_date, make_df


def test_itemset_size_is_capped_for_duplicate_rows_with_many_codes(spark):
    codes = [f"{code:04d}" for code in range(25)]
    rows = [{"method_codes": "  ".join(codes[::-1] * 2), "weapon_used_cd": 15}] * 2
    rows += [{"method_codes": "a"}] * 397 + [
        {"method_codes": "a b"},
        {"method_codes": " "},
        {},
    ]
    expected = [
        (" ".join(items), size, 2, 2)
        for size in range(1, 5)
        for items in combinations(codes, size)
    ]
    assert_same_rows(
        find_frequent_method_sets(make_df(spark, rows)), [*expected, ("a", 1, 398, 0)]
    )


@pytest.mark.parametrize("peaks", [(2, 9, 15, 21), (12, 16, 19, 23)])
def test_clusters_districts_by_peak_hour(spark, peaks):
    rng = random.Random(0)
    district_hours = {
        district: [
            rng.choice([peaks[district % 4], rng.randrange(24)])
            for _ in range(60 + district)
        ]
        for district in range(24)
    }
    rows = [
        (district, 100 * hour + 59)
        for district, hours in district_hours.items()
        for hour in hours
    ]
    rows += [(99, 1200)] * 19 + [(99, 1260), (0, None), (0, 2400)] + [(None, 1200)] * 30
    df = make_df(spark, rows, {"district_no": "int", "time_occ": "int"})

    hourly_shares = np.array(
        [
            np.bincount(hours, minlength=24) / len(hours)
            for hours in district_hours.values()
        ]
    )
    expected = [
        (
            district,
            len(district_hours[district]),
            district % 4 + 1,
            np.linalg.norm(
                hourly_shares[district] - hourly_shares[district % 4 :: 4].mean(axis=0)
            ),
        )
        for district in district_hours
    ]
    assert_same_rows(cluster_districts(df), expected)


def make_synthetic_series(num_noisy_series=0):
    """Return synthetic reports and a mapping from report number to ground-truth series.

    The first `num_noisy_series` series have weakly matching reports between their members.
    """
    rng = random.Random(0)
    rows, series_by_report = [], {}

    def add_report(day, lat, lon, codes, series_id=None):
        series_by_report[len(rows)] = series_id
        fields = {
            "offence_cd": rng.randrange(3),
            "method_codes": " ".join(map(str, codes)),
        }
        date_occ = format_date(date(2015, 1, 1) + timedelta(day))
        rows.append(
            {
                "report_no": len(rows),
                "date_occ": date_occ,
                "lat": lat,
                "lon": lon,
                **fields,
            }
        )

    def sample_location():
        return 45 + rng.random() / 5, 7 + rng.random() / 5

    for _ in range(1500):
        add_report(rng.randrange(2000), *sample_location(), rng.sample(range(60), 3))
        add_report(rng.randrange(2000), 45.1, 7.1, rng.sample(range(60), 3))
    for series_id in range(100):
        day, (lat, lon), codes = (
            rng.randrange(2000),
            sample_location(),
            rng.sample(range(60), 3),
        )
        for _ in range(4):
            day += rng.randint(1, 9)
            add_report(day, lat + rng.random() / 1000, lon, codes, series_id)
            for code in codes if series_id < num_noisy_series else ():
                add_report(day, lat, lon, [code, *rng.sample(range(100, 9000), 3)])
    return rows, series_by_report
