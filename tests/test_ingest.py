"""Tests for the output written by the ingestion, validation and export jobs."""

import csv

import pytest

from blotter import cli
from blotter.ingest.checked import validate_and_load
from blotter.ingest.convert import convert_files
from blotter.ingest.export import EXPORT_SCHEMA, export_in_time_order, read_export
from blotter.ingest.history import publish_history
from blotter.quality.validation import validate
from blotter.schemas import INCIDENT_SCHEMA, LINE_SCHEMA, STATION_SCHEMA
from blotter.sources.snapshots import SnapshotTable
from tests.support import assert_same_rows, format_date, make_df, jobs_of, rows_of


def make_csv_line(report_no, day="2015-03-04") -> str:
    return f"{report_no},,{format_date(day)},0500" + "," * (len(INCIDENT_SCHEMA) - 4)


def test_convert_writes_one_output_per_file_and_never_overwrites(spark, tmp_path):
    for name, report_no in {"old": 1, "new": 2}.items():
        (tmp_path / f"{name}.csv").write_text(f"header\n{make_csv_line(report_no)}\n")
    path_pairs = [
        (tmp_path / f"{name}.csv", tmp_path / name) for name in ("old", "new")
    ]

    with jobs_of(spark) as jobs:
        converted_df = convert_files(spark, path_pairs).select(
            "file_name", "report_no", "time_occ"
        )
    assert len(jobs) == len(path_pairs)
    assert_same_rows(converted_df, [("old.csv", 1, 500), ("new.csv", 2, 500)])
    assert rows_of(spark.read.parquet(str(tmp_path / "new")).select("report_no")) == [
        (2,)
    ]
    with pytest.raises(FileExistsError):
        convert_files(
            spark, [(tmp_path / "old.csv", tmp_path / "fresh"), path_pairs[1]]
        )
    assert not (tmp_path / "fresh").exists()


def test_load_is_idempotent_and_corrected_file_clears_quarantine(spark, tmp_path):
    def read_table(name, *columns):
        return SnapshotTable(spark, tmp_path / name).read().select(*columns)

    # The third line is intentionally malformed.
    lines = [
        ("a", 1, "head"),
        ("a", 2, make_csv_line(1)),
        ("a", 3, ' 2,"cut'),
        ("b", 1, ""),
        ("b", 2, make_csv_line(3)),
    ]
    for _ in range(2):
        summary_df = validate_and_load(make_df(spark, lines, LINE_SCHEMA), tmp_path)
        assert sum(row.lines_total for row in summary_df.collect()) == len(lines)
        assert_same_rows(
            read_table("accepted", "report_no", "time_occ"), [(1, 500), (3, 500)]
        )
        assert_same_rows(
            read_table("quarantine", "*"), [("a", 3, ' 2,"cut', "bad_quotes")]
        )

    validate_and_load(
        make_df(spark, [*lines[:2], ("a", 3, make_csv_line(2))], LINE_SCHEMA), tmp_path
    )
    assert_same_rows(read_table("accepted", "report_no"), [(1,), (2,), (3,)])
    assert_same_rows(read_table("quarantine", "*"), [])


def test_republish_overwrites_only_selected_year_partitions(spark, tmp_path):
    def make_periods(*reports):
        rows = [
            {"report_no": number, "date_occ": day and format_date(day)}
            for number, day in reports
        ]
        return {"2010s": make_df(spark, rows)}

    initial = make_periods(
        (1, "2015-01-01"), (2, "2016-01-01"), (3, None), (4, "2017-01-01")
    )
    publish_history(initial, tmp_path)
    files_2016 = publish_history(initial, tmp_path).read([2016]).inputFiles()
    table = publish_history(
        make_periods((5, "2015-06-01"), (6, "2016-06-01")), tmp_path, [2015, 2017]
    )

    assert_same_rows(
        table.read().select("report_no", "year"), [(5, 2015), (2, 2016), (3, None)]
    )
    assert table.read([2016]).inputFiles() == files_2016


def test_validation_routes_each_row_to_clean_or_quarantine_once(spark, tmp_path):
    valid = {
        "date_occ": format_date("2015-01-01"),
        "time_occ": 0,
        "area": 1,
        "lat": 1.0,
        "lon": 0.0,
    }
    rows = [
        valid | {"report_no": 1},
        valid | {"report_no": 2, "time_occ": 60, "vict_descent": "h"},
    ]
    periods = {"2010s": make_df(spark, rows), "2020s": make_df(spark, rows[:1])}
    validate(
        periods, make_df(spark, [{"prec": 1}, {"prec": 1}], STATION_SCHEMA), tmp_path
    )

    clean_df, quarantine_df = (
        SnapshotTable(spark, tmp_path / name).read() for name in ("clean", "quarantine")
    )
    assert_same_rows(clean_df.select("source", "report_no"), [("2010s", 1)])
    assert_same_rows(
        quarantine_df.select("source", "report_no", "failed_rules"),
        [("2010s", 2, ["bad_time", "unknown_descent"]), ("2020s", 1, ["wrong_period"])],
    )


def test_export_is_sorted_and_round_trips_special_characters(spark, tmp_path):
    # Synthetic addresses covering CSV quoting, escaping and encoding edge cases.
    addresses = [
        'a, "b"',
        "  padded ",
        "Ünï😀",
        "back\\slash\\",
        '"',
        "two\nlines",
        "a\r\nb\rc",
        "#",
        None,
    ]
    rows = [
        {
            "report_no": -i,
            "time_occ": i,
            "address": addresses[i % len(addresses)],
            "lat": 1e-4,
        }
        for i in range(90)
    ]
    export_in_time_order(make_df(spark, rows[::-1]), tmp_path / "export", files=4)

    row_numbers = []
    files = sorted((tmp_path / "export").glob("*.csv"))
    for path in files:
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == list(EXPORT_SCHEMA)
        row_numbers += [int(record[0]) for record in records]
    assert len(files) == 4
    assert row_numbers == list(range(1, 91))
    expected = make_df(
        spark, [row | {"row_no": i} for i, row in enumerate(rows, 1)], EXPORT_SCHEMA
    )
    assert_same_rows(read_export(spark, tmp_path / "export"), expected)


def test_export_reads_each_incident_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    incidents = make_df(spark, [{"report_no": i} for i in range(50)])
    export_in_time_order(
        incidents.mapInArrow(count_rows, incidents.schema), tmp_path / "export"
    )
    assert rows_read.value == read_export(spark, tmp_path / "export").count() == 50


@pytest.mark.parametrize("files", [None, 1, 3, 20])
@pytest.mark.parametrize("copies", [0, 2])
def test_export_keeps_duplicates_and_sorts_null_or_invalid_keys_first(
    spark, tmp_path, files, copies
):
    # Synthetic sort keys in the expected order, including one with a malformed date.
    keys = [
        (None, None, 7),
        ("NOT KNOWN", -1, 7),
        (format_date("0001-01-01"), 2400, 3),
        (format_date("2015-03-04"), None, 9),
        (format_date("2015-03-04"), 500, None),
        (format_date("2015-03-04"), 500, 2**62),
        (format_date("9999-12-31"), 0, 1),
    ]
    keys = [key for key in keys for _ in range(copies)]
    columns = ["date_occ", "time_occ", "report_no"]
    rows = [dict(zip(columns, key, strict=True)) for key in reversed(keys)]
    export_in_time_order(make_df(spark, rows), tmp_path / "export", files)
    exported_df = read_export(spark, tmp_path / "export").select("row_no", *columns)
    assert_same_rows(
        exported_df, [(row_no, *key) for row_no, key in enumerate(keys, 1)]
    )


def test_cli_convert_load_and_infer_commands(spark, tmp_path, capsys):
    csv_path = tmp_path / "extract.csv"
    csv_path.write_text(f"Report No,Date Rptd\n{make_csv_line(2**40)}\nshort\n")
    cli.main(["convert", "--file", str(csv_path), str(tmp_path / "converted")])
    cli.main(["load", str(tmp_path / "loaded"), str(csv_path)])
    cli.main(["infer", str(csv_path)])

    assert spark.read.parquet(str(tmp_path / "converted")).count() == 2
    accepted_df = SnapshotTable(spark, tmp_path / "loaded/accepted").read()
    assert rows_of(accepted_df.select("line_no", "report_no")) == [(2, 2**40)]
    stdout = capsys.readouterr().out
    assert "bad_width" in stdout and "date_rptd" in stdout
