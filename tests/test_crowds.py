"""Data skew tests using groups too large for an all-pairs comparison to finish."""

from datetime import date

import numpy as np
import pytest
from blotter.quality.duplicates import find_duplicate_reports
from blotter.spatial.near_repeats import count_near_repeats, link_chains
from tests.support import rows_of

SKEWED_ROW_COUNT = 100_000


@pytest.fixture
def swarm(spark):
    """Return a dense cluster of incidents over two days, at distinct points within a few metres."""
    return spark.range(SKEWED_ROW_COUNT).selectExpr(
        "45 + id % 317 * 1e-7D AS lat",
        "7 + id DIV 317 * 1e-7D AS lon",
        "concat('03/0', id % 2 + 1, '/2015 12:00:00 AM') AS date_occ",
    )


def make_filings(spark, report_no: str, time_occ: str, offence_cd: str):
    return spark.range(SKEWED_ROW_COUNT).selectExpr(
        f"{report_no} AS report_no",
        "'03/01/2015 12:00:00 AM' AS date_occ",
        f"{time_occ} AS time_occ",
        "45D AS lat",
        "7D AS lon",
        f"{offence_cd} AS offence_cd",
        "30 AS vict_age",
        "'F' AS vict_sex",
        "string(NULL) AS vict_descent",
    )


def test_one_incident_with_many_report_numbers_each_filed_twice(spark):
    duplicates = find_duplicate_reports(
        make_filings(spark, "id", "explode(array(1200, 1220))", "1")
    )
    expected_condition = "first_report_no = 0 AND matches_total = report_no"
    summary = duplicates.selectExpr("count(*)", f"bool_and({expected_condition})")
    assert rows_of(summary) == [(SKEWED_ROW_COUNT - 1, True)]


def test_one_report_duplicating_many_others(spark):
    duplicates = find_duplicate_reports(
        make_filings(spark, f"explode(array(id, {SKEWED_ROW_COUNT}))", "0", "id")
    )
    assert rows_of(duplicates) == [(SKEWED_ROW_COUNT, 0, SKEWED_ROW_COUNT)]


def test_many_duplicate_groups_sharing_two_hot_keys(spark):
    """Each report shares two rows with every other report and a third with exactly one other."""
    offence_expr = "explode(array(-1, -2, id DIV 2))"
    duplicates = find_duplicate_reports(make_filings(spark, "id", "0", offence_expr))
    expected_condition = "first_report_no = 0 AND matches_total = report_no"
    summary = duplicates.selectExpr("count(*)", f"bool_and({expected_condition})")
    assert rows_of(summary) == [(SKEWED_ROW_COUNT - 1, True)]


def test_counts_all_near_repeats_in_dense_cluster(swarm):
    counts = count_near_repeats(swarm).groupBy("occurred_on", "nearby_total").count()
    rows_per_day = SKEWED_ROW_COUNT // 2
    assert sorted(rows_of(counts)) == [
        (date(2015, 3, 1), rows_per_day, rows_per_day),
        (date(2015, 3, 2), 0, rows_per_day),
    ]


def test_dense_cluster_forms_one_chain(swarm):
    chains = link_chains(swarm).groupBy("chain_lat", "chain_lon", "chain_total").count()
    assert rows_of(chains) == [(45.0, 7.0, SKEWED_ROW_COUNT, SKEWED_ROW_COUNT)]
