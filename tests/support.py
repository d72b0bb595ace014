"""Test helpers for building small tables and comparing results."""

import math
import uuid
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from blotter import settings
from blotter.schemas import INCIDENT_SCHEMA, to_ddl
from blotter.sources.files import Location
from blotter.sources.tables import SCHEMAS, table_path

# Disable broadcasts and partition coalescing, and treat small groups as hot keys, so that
# small inputs exercise the large-scale code paths.
TINY_LIMITS = {
    settings.BROADCAST_BYTES.key: 0,
    settings.HOT_KEY_ROWS.key: 5,
    settings.EDGES_PER_TASK.key: 40,
    settings.INLINE_SITES.key: 0,
    settings.REGION_PRECINCTS.key: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 5,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ltz": pa.timestamp("us", tz="UTC"),
}


@contextmanager
def configured(spark, options):
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def jobs_of(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


@contextmanager
def stopped_before_commit():
    """Inject a failure between writing and committing table files; expect the block to raise it."""
    error = InterruptedError("stopped for the test")
    with patch.object(Location, "publish_text", side_effect=error):
        with pytest.raises(Exception, match=str(error)):
            yield


def is_valid_location(lat, lon) -> bool:
    return (
        None not in (lat, lon)
        and abs(lat) <= 90
        and abs(lon) <= 180
        and (lat, lon) != (0, 0)
    )


def format_date(day: date | str, time_of_day: str = "12:00:00 AM") -> str:
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return f"{day.month:02d}/{day.day:02d}/{day.year:04d} {time_of_day}"


def make_arrow_table(rows, schema) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    rows = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_df(spark, rows, schema=INCIDENT_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def write_tables(data_dir: Path, **tables) -> str:
    """Write the tables as Parquet under ``data_dir`` and return it. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            connection.execute(
                f"CREATE TABLE {name} AS SELECT * FROM read_parquet(?)", [path]
            )
        return connection.sql(query).to_arrow_table()


def rows_of(table) -> list[tuple]:
    """Return the rows of a Spark DataFrame or Arrow table as tuples, preserving order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that rows match in any order, counting duplicates. Doubles may differ by ``tolerance``."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else rows_of(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        matches = [
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=1e-11, abs_tol=tolerance)
    return a == b


def _sort_key(row) -> list:
    def null_safe_key(value):
        if value is None or value != value:
            return (0, value is None)
        if isinstance(value, datetime) and value.tzinfo:
            return (1, value.astimezone(UTC))
        return (1, value)

    return [null_safe_key(value) for value in row]
