"""Invariant tests: totals reconcile and equivalent inputs produce the same results."""

import csv
import io
import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from blotter.jobs import JOBS
from blotter.schemas import INCIDENT_SCHEMA
from tests import awkward
from tests.support import assert_same_rows, is_valid_location, rows_of, write_tables

TABLES = awkward.generate_tables()
PERIODS = ("incidents_2010s", "incidents_2020s")
INCIDENTS = [row for period in PERIODS for row in TABLES[period]]


def is_firearm(row) -> bool:
    return str(row["weapon_used_cd"]).startswith("1")


ROADWAY_COUNT = sum(row["premis_cd"] == 101 for row in INCIDENTS)
LOCATED_INCIDENTS = [
    row for row in INCIDENTS if is_valid_location(row["lat"], row["lon"])
]


def shuffled() -> dict:
    return {
        name: random.Random(0).sample(rows, len(rows)) for name, rows in TABLES.items()
    }


def in_one_period() -> dict:
    return {"incidents_2010s": [], "incidents_2020s": INCIDENTS}


def doubled() -> dict:
    return {name: TABLES[name] * 2 for name in (*PERIODS, "incident_revisions")}


def firearm_rows_doubled() -> dict:
    return {
        name: TABLES[name] + list(filter(is_firearm, TABLES[name])) for name in PERIODS
    }


def codes_reordered_and_repeated() -> dict:
    def reverse_and_duplicate_codes(row):
        codes = row["method_codes"]
        return row | {"method_codes": codes and " ".join(codes.split(" ")[::-1] * 2)}

    return {
        name: list(map(reverse_and_duplicate_codes, TABLES[name])) for name in PERIODS
    }


def addresses_respaced() -> dict:
    def reformat_address(row):
        address = row["address"]
        return row | {
            "address": address and address.replace(" ", "   ").replace("l", "L")
        }

    return {name: list(map(reformat_address, TABLES[name])) for name in PERIODS}


def run_jobs_concurrently(spark, *runs: tuple[str, str]) -> list:
    """Run each (job name, data directory) pair concurrently and return Arrow tables in order."""
    with ThreadPoolExecutor() as pool:
        return list(pool.map(lambda run: JOBS[run[0]](spark, run[1]).toArrow(), runs))


@pytest.fixture
def before_and_after(spark, awkward_dir, tmp_path):
    def run(job_name, table_overrides):
        modified_dir = write_tables(tmp_path, **TABLES | table_overrides)
        return run_jobs_concurrently(
            spark, (job_name, awkward_dir), (job_name, modified_dir)
        )

    return run


@pytest.mark.parametrize(
    ("name", "change"),
    [
        ("approx_frequent_addresses", addresses_respaced),
        ("busiest_months", in_one_period),
        ("frequent_method_sets", codes_reordered_and_repeated),
        ("incidents_at_firearm_points", firearm_rows_doubled),
        ("latest_report_versions", shuffled),
        ("probable_duplicate_reports", doubled),
        ("report_status_history", shuffled),
        ("resolve_geocodes", shuffled),
        ("time_to_close", doubled),
    ],
)
def test_equivalent_inputs_produce_same_result(before_and_after, name, change):
    before, after = before_and_after(name, change())
    assert before.num_rows > 0
    assert_same_rows(after, before)


def test_duplicate_geocodes_change_only_row_count(before_and_after):
    before, after = before_and_after(
        "resolve_geocodes", {"geocodes": TABLES["geocodes"] * 2}
    )
    expected = [
        (*point, 2 * count, candidates) for *point, count, candidates in rows_of(before)
    ]
    assert_same_rows(after, expected)


def test_doubling_incidents_doubles_density(before_and_after):
    before, after = map(
        rows_of, before_and_after("incident_density_surface", doubled())
    )
    densities = {(y, x): density for y, x, density in after}
    assert before and all(
        densities[y, x] == pytest.approx(2 * value) for y, x, value in before
    )


@pytest.mark.parametrize("name", ["descent_by_income", "station_distance"])
def test_raw_lines_and_loaded_rows_produce_same_report(spark, tmp_path, name):
    # CSV cannot distinguish an empty string from null.
    rows = [row for row in LOCATED_INCIDENTS if row["vict_descent"] != ""]
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(INCIDENT_SCHEMA))
    writer.writeheader()
    writer.writerows(rows)
    lines = [("all.csv", *line) for line in enumerate(buffer.getvalue().splitlines())]
    tables = {"incidents_2010s": rows, "incidents_2020s": [], "incident_lines": lines}
    data_dir = write_tables(tmp_path, **TABLES | tables)
    loaded, raw = run_jobs_concurrently(
        spark, (name, data_dir), (f"{name}_from_lines", data_dir)
    )
    assert loaded.num_rows > 0
    assert_same_rows(raw, loaded)
