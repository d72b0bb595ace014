"""Evaluate model predictions on held-out data against simple baselines."""

import math
import random
from collections import Counter

import numpy as np

from blotter.models.area_forecast import forecast_months
from blotter.models.firearm_use import score_firearm_use, train_firearm_model
from blotter.models.hot_cells import predict_cells
from blotter.models.zip_codes import fill_zip_codes
from blotter.schemas import GEOCODE_SCHEMA
from tests.awkward import EDGE_CASE_POINTS
from tests.support import assert_same_rows, format_date, make_df, is_valid_location


def test_saved_firearm_model_beats_offence_rate_baseline(spark, tmp_path):
    rng = random.Random(0)

    def make_incident(report_no):
        offence = rng.randrange(6)
        premises = rng.randrange(5)
        hour = rng.randrange(24)
        odds = math.exp(offence - 4 + (premises == 0) + (hour >= 21))
        weapon = 102 if rng.random() < odds / (1 + odds) else rng.choice([None, 400])
        features = {
            "offence_cd": offence or None,
            "premis_cd": premises,
            "time_occ": 100 * hour,
        }
        return {
            "report_no": report_no,
            "weapon_used_cd": weapon,
            "area": rng.randrange(9),
            **features,
        }

    train_rows = [make_incident(-1) for _ in range(10_000)]
    test_rows = [make_incident(i) for i in range(3000)]
    unseen_features = {
        "offence_cd": 77,
        "premis_cd": -5,
        "time_occ": 9999,
        "area": 2**31 - 1,
    }
    edge_cases = [{"report_no": 3000}, unseen_features | {"report_no": 3001}]
    edge_cases.append(unseen_features | {"report_no": 3002, "weapon_used_cd": 1})
    train_firearm_model(make_df(spark, train_rows), str(tmp_path))
    scores = sorted(
        score_firearm_use(
            make_df(spark, test_rows + edge_cases), str(tmp_path)
        ).collect()
    )

    assert [row.is_firearm for row in scores[:3000]] == [
        row["weapon_used_cd"] == 102 for row in test_rows
    ]
    assert all(0 < row.probability < 1 for row in scores)
    assert scores[3001].probability == scores[3002].probability

    def log_loss(probabilities):
        pairs = zip(probabilities, scores, strict=False)
        return -np.mean([math.log(p if row.is_firearm else 1 - p) for p, row in pairs])

    totals = Counter(row["offence_cd"] for row in train_rows)
    positives = Counter(
        row["offence_cd"] for row in train_rows if row["weapon_used_cd"] == 102
    )
    baseline = [
        (positives[row["offence_cd"]] + 1) / (totals[row["offence_cd"]] + 2)
        for row in test_rows
    ]
    assert (
        log_loss([row.probability for row in scores[:3000]])
        < log_loss(baseline) - 0.005
    )


def test_forecast_beats_prior_year_baseline_without_data_leakage(spark):
    rng = np.random.default_rng(0)
    counts = {
        (area, year, month): rng.poisson(
            (8 + area + (year - 2015) * area / 8) * (1 + month / 12)
        )
        for area in range(10)
        for year in range(2015, 2025)
        for month in range(1, 13)
    }
    counts |= {(50, 2022, 12): 3, (60, 2023, 5): 4, (None, 2020, 1): 9}
    rows = [
        (area, format_date(f"{year}-{month:02d}-15"), year)
        for (area, year, month), count in counts.items()
        for _ in range(count)
    ]
    df = make_df(
        spark,
        [*rows, (70, "x", 0)],
        {"area": "int", "date_occ": "string", "known": "int"},
    )
    forecasts = forecast_months(df).collect()

    expected = [
        (a, m, counts.get((a, 2023, m), 0))
        for a in [*range(10), 50]
        for m in range(1, 13)
    ]
    assert sorted(row[:3] for row in forecasts) == expected
    assert all(0 <= row.forecast < 100 for row in forecasts)
    baseline_error = sum(
        abs(counts.get((a, 2022, m), 0) - actual) for a, m, actual in expected
    )
    assert (
        sum(abs(row.forecast - row.actual_total) for row in forecasts)
        < 0.9 * baseline_error
    )

    train_only_df = forecast_months(df.filter("known < 2023")).select(
        "area", "month", "forecast"
    )
    assert_same_rows(
        train_only_df, [(row.area, row.month, row.forecast) for row in forecasts]
    )


def test_forecast_handles_single_month_of_history(spark):
    forecasts = forecast_months(
        make_df(spark, [{"area": 1, "date_occ": format_date("2022-12-01")}] * 5)
    )
    assert_same_rows(forecasts, [(1, month, 0, 5.0) for month in range(1, 13)])


def test_hotspots_match_or_beat_prior_year_baseline_without_data_leakage(spark):
    rng = np.random.default_rng(0)
    counts = {
        (cell, year): rng.poisson(rate)
        for cell, rate in enumerate(rng.exponential(1.0, 810))
        for year in range(2016, 2025)
    } | {(900, 2023): 5}
    rows = [
        (45.001, 0.001 + cell / 200, format_date(f"{year}-06-01"), year)
        for (cell, year), count in counts.items()
        for _ in range(count)
    ]
    rows += [(0.0, 0.0, format_date("2022-01-01"), 0), (45.0, 7.0, None, 0)]
    df = make_df(
        spark,
        rows,
        {"lat": "double", "lon": "double", "date_occ": "string", "known": "int"},
    )
    cells = sorted(
        predict_cells(df).collect(), key=lambda row: (-row.score, row.cell_x)
    )

    train_cells = {
        cell for (cell, year), count in counts.items() if count and year < 2023
    }
    assert {row.cell_x: row.actual_total for row in cells} == {
        c: counts[c, 2023] for c in train_cells
    }
    top_k = math.ceil(len(train_cells) / 20)
    assert [row.is_hot for row in cells] == [True] * top_k + [False] * (
        len(train_cells) - top_k
    )
    baseline = sorted(train_cells, key=lambda cell: (-counts[cell, 2022], cell))[:top_k]
    assert sum(row.actual_total for row in cells[:top_k]) >= sum(
        counts[c, 2023] for c in baseline
    )

    train_only_df = predict_cells(df.filter("known < 2023")).select("cell_x", "score")
    assert_same_rows(train_only_df, [(row.cell_x, row.score) for row in cells])


def test_zip_code_model_learns_nested_regions(spark, any_limits):
    rng = random.Random(0)
    points = {(45 + rng.random() / 10, 7 + rng.random() / 10) for _ in range(2000)}
    labels = {
        point: 10001 + (math.dist(point, (45.05, 7.05)) > 0.035) for point in points
    }
    rows = [(*point, str(code)) for point, code in labels.items()]
    unlabelled = [(45.05, 7.05), (-90.0, -180.0), (90.0, 180.0), *EDGE_CASE_POINTS]
    df = make_df(
        spark,
        rows + rows[:50] + [(*point, "n/a") for point in unlabelled],
        GEOCODE_SCHEMA,
    )
    predictions = {(row.lat, row.lon): row for row in fill_zip_codes(df).collect()}

    held_out = {point for point in points if math.floor(point[0] * 1000) % 5 == 0}
    assert predictions.keys() == held_out | {
        point for point in unlabelled if is_valid_location(*point)
    }
    assert {row.predicted_zip for row in predictions.values()} == {10001, 10002}
    assert predictions[45.05, 7.05].predicted_zip == 10001
    assert (
        np.mean(
            [predictions[point].predicted_zip == labels[point] for point in held_out]
        )
        > 0.95
    )


def test_predicted_zip_code_is_null_without_training_data(spark):
    df = make_df(spark, [(45.0, 7.0, "10001"), (45.001, 7.0, None)], GEOCODE_SCHEMA)
    assert_same_rows(
        fill_zip_codes(df), [(45.0, 7.0, 10001, None), (45.001, 7.0, None, None)]
    )
