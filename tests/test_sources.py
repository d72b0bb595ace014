import gzip
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from blotter.schemas import LINE_SCHEMA
from blotter.sources import line_archive
from blotter.sources.readers import (
    read_csv,
    read_csv_inferred,
    read_parquet,
    read_record_lines,
)
from blotter.sources.snapshots import SnapshotTable
from blotter.workspace import new_scratch_path, get_shared_folder
from tests.support import assert_same_rows, configured, make_df, jobs_of

NOTE_SCHEMA = {"number": "int", "note": "string"}
YEAR_SCHEMA = {"year": "int", "note": "string"}


def test_read_csv_skips_only_per_file_headers_and_blank_lines(spark, tmp_path):
    # Synthetic files with a repeated header, another file's header as a record, and malformed rows.
    (tmp_path / "a.csv").write_bytes(
        b'No ,Note\r\n07,"x, ""y"""\r\n \t\r\nNo ,Note\r\nNO,NOTE\r\n'
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b'NO,NOTE\n1\n\n2,"open, end\n3,a,surplus')
    )
    (tmp_path / "c.csv").write_bytes(b"")
    (tmp_path / "d.csv").write_bytes("\ufeffno,note\n4,a\rb\n\ufeffno,note\n".encode())
    expected = [
        (7, 'x, "y"'),
        (None, "NOTE"),
        (1, None),
        (2, "open, end"),
        (3, "a"),
        (4, "a\rb"),
    ]
    assert_same_rows(read_csv(spark, tmp_path, NOTE_SCHEMA), expected)


def test_read_csv_preserves_records_across_splits(spark, tmp_path):
    lines = [f"{number},x" if number % 50 else "n,note" for number in range(500)]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        records = read_csv(spark, tmp_path / "long.csv", NOTE_SCHEMA)
        assert_same_rows(
            records, [(number, "x") for number in range(500) if number % 50]
        )


def test_read_csv_scans_once_and_handles_special_characters_in_file_names(
    spark, tmp_path
):
    for number, name in enumerate(["a b+c.csv", "100%25 #é.csv"]):
        (tmp_path / name).write_text(f"n{number},note\n" + f"{number},x\n" * 200)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        with jobs_of(spark) as jobs:
            assert (
                len(read_csv(spark, tmp_path / "a b+c.csv", NOTE_SCHEMA).collect())
                == 200
            )
        assert len(jobs) == 1
        assert_same_rows(
            read_csv(spark, tmp_path, NOTE_SCHEMA), [(0, "x"), (1, "x")] * 200
        )


def test_read_csv_inferred_normalizes_column_names_and_infers_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'AREA ,Vict Descent\n01,"a ""b"", c"\nAREA ,Vict Descent\n'
    )
    (tmp_path / "b.csv").write_text('AREA,DESCENT\n\n2\n3,"open, end')
    df = read_csv_inferred(spark, tmp_path)
    assert df.dtypes == [("area", "int"), ("vict_descent", "string")]
    assert_same_rows(df, [(1, 'a "b", c'), (2, None), (3, "open, end")])


def test_read_parquet_unions_files_by_column_position(spark, tmp_path):
    pq.write_table(pa.table({"No ": [1], "Note": ["a"]}), tmp_path / "a")
    pq.write_table(
        pa.table({"note": [2], "number": ["b"], "more": [0]}), tmp_path / "b"
    )
    pq.write_table(pa.table({"number": [3]}), tmp_path / "narrow")
    assert_same_rows(
        read_parquet(spark, [tmp_path / "a", tmp_path / "b"], NOTE_SCHEMA),
        [(1, "a"), (2, "b")],
    )
    with pytest.raises(ValueError, match="1 columns"):
        read_parquet(spark, tmp_path / "narrow", NOTE_SCHEMA)


def test_read_parquet_rejects_misaligned_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"file": ["a"], "number": [1], "note": ["b"]}), tmp_path / "shifted"
    )
    with pytest.raises(ValueError, match="file:string in the place of number:int"):
        read_parquet(spark, tmp_path / "shifted", NOTE_SCHEMA)


def test_archive_preserves_line_numbers_across_splits(spark, tmp_path):
    files = {
        "long.csv": [f"{number % 7},x" * (number % 3) for number in range(299)],
        "short.csv": ["h"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        archive = line_archive.archive_files(spark, tmp_path)
        actual = archive.selectExpr(
            "substring_index(file_name, '/', -1)", "line_no", "raw_line"
        )
        expected = [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, 1)
        ]
        assert_same_rows(actual, expected)


def test_large_archived_file_is_restored_as_part_files_with_headers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_archive, "_LINES_PER_PART", 20)
    lines = [("a/b*.csv", 100 - number, f"line {number}") for number in range(100)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        paths = line_archive.restore_files(
            make_df(spark, lines, LINE_SCHEMA), str(tmp_path / "restored")
        )
    part_files = list(Path(paths["a/b*.csv"]).glob("part-*"))
    assert len(part_files) > 1
    assert {part.read_text().splitlines()[0] for part in part_files} == {"line 99"}
    assert_same_rows(
        read_record_lines(spark, paths.values()), [line[2:] for line in lines[:99]]
    )


def test_partitions_are_replaced_and_read_independently(spark, tmp_path):
    initial_rows = [(2015, "a"), (2016, "b"), (None, "c"), (-1, "d")]
    SnapshotTable(spark, tmp_path, "year").overwrite(
        make_df(spark, initial_rows, YEAR_SCHEMA)
    )
    table = SnapshotTable(spark, tmp_path, "ignored once the table exists")
    untouched_files = table.read([None]).inputFiles()
    table.replace_partitions(make_df(spark, [(2015, "new")], YEAR_SCHEMA), [2016])

    assert_same_rows(
        SnapshotTable(spark, tmp_path).read(), [(2015, "new"), (None, "c"), (-1, "d")]
    )
    assert table.read([None]).inputFiles() == untouched_files
    assert len(untouched_files) == 1
    assert_same_rows(table.read([2016]), [])


def test_unused_folders_excludes_data_referenced_by_retained_versions(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, "year")
    for year in (2015, 2016, 2016, 2016):
        table.replace_partitions(make_df(spark, [(year, "")], YEAR_SCHEMA))
    (tmp_path / "data/00000005-in-progress").mkdir()
    assert [int(Path(path).name[:8]) for path in table.unused_folders()] == [2]
    assert [int(Path(path).name[:8]) for path in table.unused_folders(1)] == [2, 3]


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('stopped')) AS id")
        )
    assert_same_rows(SnapshotTable(spark, tmp_path).read(), [(0,), (1,), (2,)])


def test_conflicting_write_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer = SnapshotTable(spark, tmp_path)
    stale_writer = SnapshotTable(spark, tmp_path)
    first_writer.overwrite(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.overwrite(spark.range(2))
    assert_same_rows(SnapshotTable(spark, tmp_path).read(), [(0,)])


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "job")
    second = new_scratch_path(spark, "job")
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
