"""Tests for the standard reports via their file entry points, runners and CLI."""

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from blotter import cli
from blotter.ingest.convert import convert_files
from blotter.jobs import JOBS
from blotter.operators.joins import shuffle_join
from blotter.plans.resumable import REPORTS, run_reports
from blotter.plans.sql_steps import run_sql_steps
from blotter.reports.station_distance import distance_by_division
from blotter.sources.files import Location
from blotter.sources.tables import SCHEMAS, table_path
from blotter.stations.own_station import load_station_inputs
from tests.support import assert_same_rows, get_executed_plan, rows_of

FILE_OPTIONS = {
    "busiest_months": {"incidents": ["incidents_2010s", "incidents_2020s"]},
    "day_parts": {"incidents": ["incidents_2010s", "incidents_2020s"]},
    "descent_by_income": {
        "incidents": ["incidents_2010s"],
        "geocodes": ["geocodes"],
        "incomes": ["zip_incomes"],
    },
    "station_distance": {
        "incidents": ["incidents_2010s", "incidents_2020s"],
        "stations": ["stations"],
    },
}


@pytest.fixture(scope="module")
def csv_dir(sample_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("csv")
    for name in SCHEMAS:
        pyarrow.csv.write_csv(
            pq.read_table(table_path(sample_dir, name)), out_dir / f"{name}.csv"
        )
    return out_dir


@pytest.fixture
def inputs(awkward_dir):
    return {name: table_path(awkward_dir, name) for name in SCHEMAS}


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("busiest_months", lambda row: (row.year or "", row.ranking)),
        ("busiest_months_sql", lambda row: (row.source, row.year or "", row.ranking)),
        ("day_parts", lambda row: -row.incidents_total),
        ("descent_by_income", lambda row: (row.income_group, -row.total_victims)),
        ("station_distance", lambda row: -row.incidents_total),
        ("precinct_distance_all_stations", lambda row: -row.incidents_total),
    ],
)
def test_report_rows_are_sorted(spark, sample_dir, name, order):
    rows = JOBS[name](spark, sample_dir).collect()
    assert len(rows) > 3
    assert rows == sorted(rows, key=order)


@pytest.mark.parametrize("name", FILE_OPTIONS)
def test_csv_and_parquet_inputs_produce_same_report(
    spark, sample_dir, csv_dir, tmp_path, name
):
    args = ["report", name, "--output", str(tmp_path / "report")]
    for option, tables in FILE_OPTIONS[name].items():
        args += [f"--{option}", *(str(csv_dir / f"{table}.csv") for table in tables)]
    cli.main(args)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report")), JOBS[name](spark, sample_dir)
    )


def test_converted_files_produce_same_reports(spark, sample_dir, csv_dir, tmp_path):
    for table in (
        "incidents_2010s",
        "incidents_2020s",
        "geocodes",
        "zip_incomes",
        "stations",
    ):
        paths = csv_dir / f"{table}.csv", table_path(tmp_path, table)
        convert_files(spark, [paths], SCHEMAS[table])
    for name in FILE_OPTIONS:
        assert_same_rows(
            JOBS[name](spark, str(tmp_path)), JOBS[name](spark, sample_dir)
        )


def test_column_name_case_and_spacing_do_not_affect_results(
    spark, awkward_dir, tmp_path
):
    for name in SCHEMAS:
        table = pq.read_table(table_path(awkward_dir, name))
        if name == "incidents_2010s":
            table = table.rename_columns({"area": "AREA ", "date_occ": "DATE OCC"})
        pq.write_table(table, table_path(tmp_path, name))
    for name in (
        "weekday_hour_matrix",
        "stream_station_distance",
        "run_reports_resumable",
    ):
        assert_same_rows(
            JOBS[name](spark, str(tmp_path)), JOBS[name](spark, awkward_dir)
        )


def test_join_strategy_does_not_affect_distance_report(spark, awkward_dir):
    tables = load_station_inputs(spark, awkward_dir)
    broadcast_df = distance_by_division(*tables)
    shuffle_df = distance_by_division(*tables, shuffle_join)
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_df)
    assert "SortMergeJoin" in get_executed_plan(shuffle_df)
    assert rows_of(shuffle_df) == rows_of(broadcast_df)


def test_reports_use_single_pruned_incident_scan_without_python_udfs(spark, sample_dir):
    plans = {name: get_executed_plan(JOBS[name](spark, sample_dir)) for name in REPORTS}
    assert "EqualTo(premis_cd,101)" in plans["day_parts"]
    assert "ReadSchema: struct<date_occ:string>" in plans["busiest_months"]
    assert plans["descent_by_income"].count("FileScan parquet [date_occ") == 1
    assert not any("Python" in plan or "report_no" in plan for plan in plans.values())


def test_sql_steps_can_reference_earlier_steps_and_leave_no_temp_views(spark):
    steps = [
        (
            "even",
            "SELECT * FROM numbers WHERE id % 2 = 0 -- braces {like these} are only text",
        ),
        (
            "total",
            "WITH big AS (SELECT * FROM even WHERE id > 2) SELECT sum(id) total FROM big;",
        ),
        (
            "result",
            "SELECT id, (SELECT total FROM total), '{}' FROM even ORDER BY id DESC LIMIT 1",
        ),
    ]
    assert rows_of(run_sql_steps(spark, {"numbers": spark.range(8)}, steps)) == [
        (6, 10, "{}")
    ]
    assert spark.sql("SHOW VIEWS").isEmpty()


@pytest.mark.parametrize(
    "steps", [[], [("a b", "SELECT 1")], [("Numbers", "SELECT 1")]]
)
def test_rejects_empty_sql_steps_or_invalid_step_names(spark, steps):
    with pytest.raises(ValueError):
        run_sql_steps(spark, {"numbers": spark.range(1)}, steps)


def test_interrupted_run_resumes_from_incomplete_report(
    spark, inputs, tmp_path, monkeypatch
):
    original_publish = Location.publish

    def fail_on_day_parts_publish(location, staging):
        if "day_parts" in location.uri:
            raise InterruptedError
        original_publish(location, staging)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "publish", fail_on_day_parts_publish)
        run_reports(spark, inputs, tmp_path / "stopped")
    assert list(tmp_path.glob("stopped/_day_parts*/*.parquet"))
    published_files = set(tmp_path.glob("stopped/[!_]*/*.parquet"))

    del inputs["stations"], inputs["geocodes"]
    resumed = {
        row.report: row
        for row in run_reports(spark, inputs, tmp_path / "stopped").collect()
    }
    uninterrupted_df = run_reports(spark, inputs, tmp_path / "unbroken", ["day_parts"])
    assert [resumed["day_parts"]] == uninterrupted_df.collect()
    new_files = set(tmp_path.glob("stopped/[!_]*/*.parquet")) - published_files
    assert {path.parent.name for path in new_files} == {"day_parts"}
    for name, row in resumed.items():
        assert (
            spark.read.parquet(f"{tmp_path}/stopped/{name}").count() == row.result_rows
        )
    assert len(resumed) == 4


def test_missing_columns_raise_before_writing_output(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="lacks division, address, prec"):
        run_reports(spark, inputs | {"stations": inputs["geocodes"]}, tmp_path)
    assert not list(tmp_path.iterdir())


def test_cli_list_run_and_sql_commands(spark, sample_dir, csv_dir, tmp_path, capsys):
    (tmp_path / "answer.sql").write_text(
        "SELECT count(*) * 1000 AS thousands FROM posts"
    )
    csv_args = ["--csv", "posts", str(csv_dir / "stations.csv")]
    cli.main(["list"])
    cli.main(["run", "day_parts", sample_dir])
    cli.main(["sql", str(tmp_path / "answer.sql"), *csv_args, *csv_args])
    stdout = capsys.readouterr().out
    station_count = pq.read_metadata(table_path(sample_dir, "stations")).num_rows
    assert all(
        word in stdout for word in [*JOBS, "afternoon", f"{2 * station_count}000"]
    )
