import csv as python_csv
import random
import re
from datetime import date, datetime

import numpy as np
import pytest

from blotter.functions import codes, csv, dates, sql, text
from tests import awkward
from tests.support import make_df, rows_of

ENDPOINTS_SCHEMA = dict.fromkeys(["lat", "lon", "y", "x"], "double")


def evaluate(spark, expression, values, dtype="string"):
    df = make_df(spark, [(value,) for value in values], {"value": dtype})
    return [row[0] for row in rows_of(df.selectExpr(expression))]


def test_parse_date_accepts_only_valid_calendar_dates(spark):
    def date_or_none(*parts):
        try:
            return date(*parts)
        except ValueError:
            return None

    days = [(year, 2, 29) for year in range(10_000)]
    days += [
        (year, m, d) for year in (1, 2015, 2016) for m in range(14) for d in range(33)
    ]
    date_strings = [f"{m:02d}/{d:02d}/{year:04d} 12:00:00 AM" for year, m, d in days]
    assert evaluate(spark, dates.parse_date("value"), date_strings) == [
        date_or_none(*day) for day in days
    ]


def test_date_parsing_requires_exact_format(spark):
    timestamps = evaluate(
        spark, dates.parse_timestamp("value"), awkward.EDGE_CASE_DATES
    )
    assert [timestamp for timestamp in timestamps if timestamp] == [
        datetime(2016, 2, 29, 23, 59, 59),
        datetime(2015, 3, 4, 13, 2, 3),
        datetime(2009, 12, 31),
    ]
    assert evaluate(spark, dates.parse_date("value"), ["03/04/2015 12:00:00 AM\n"]) == [
        None
    ]


@pytest.mark.parametrize(
    ("expression", "kind", "expected"),
    [
        (
            codes.day_part("value"),
            "int",
            {
                499: "night",
                500: "morning",
                1199: "morning",
                1200: "afternoon",
                1699: "afternoon",
            }
            | {
                1700: "evening",
                2099: "evening",
                2100: "night",
                -1: "night",
                None: "night",
            },
        ),
        (
            codes.is_firearm("value"),
            "int",
            {102: True, 15: True, 1000: True, 210: False, -1: False, None: False},
        ),
        (
            codes.descent_label("value"),
            "string",
            {"H": "Hispanic/Latin/Mexican", "X": "Unknown", "h": "Unknown", None: None},
        ),
        (
            codes.distinct_method_codes("value"),
            "string",
            {" 20  010 20": ["010", "20"], "": [], None: []},
        ),
        (
            dates.hour_from_hhmm("value"),
            "int",
            {0: 0, 2359: 23, 1160: None, 2400: None, -1: None},
        ),
        (
            text.digits_to_int("value"),
            "string",
            {
                "$52,806": 52806,
                "$1,234.50": 123450,
                "-$5": 5,
                "---": None,
                "$9,999,999,999": None,
            },
        ),
        (
            text.parse_zip_code("value"),
            "string",
            {
                " 00042 ": 42,
                "69512-0001": None,
                "69512\n": None,
                "6951": None,
                None: None,
            },
        ),
        (
            text.normalize_address("value"),
            "string",
            {
                "  1  elm St ": "1 ELM ST",
                "2  élan straße": "2 éLAN STRAßE",
                "a\t b": "A\t B",
            },
        ),
        (
            text.normalize_column_name("value"),
            "string",
            {"AREA ": "area", "_Vict  Descent é": "vict_descent"},
        ),
        (sql.quoted("it's a \\ {}"), "string", {"": "it's a \\ {}"}),
    ],
    ids=lambda value: "" if not isinstance(value, dict) else str(next(iter(value))),
)
def test_expression_returns_expected_values(spark, expression, kind, expected):
    assert evaluate(spark, expression, expected, kind) == list(expected.values())


def test_csv_parsing_matches_python_csv_reader(spark):
    schema = {"a": "string", "b": "int", "c": "string", "d": "double"}
    rng = random.Random(0)
    # Build synthetic lines from random fragments; most are malformed.
    fragments = [*'"",,, \t\\é\uffff\0#07-.', '""', "9" * 10]
    lines = [
        "".join(rng.choices(fragments, k=rng.randint(1, 11))) for _ in range(20_000)
    ]

    def parse_with_python(line):
        a, b, c, d = (next(python_csv.reader([line])) + [""] * 3)[:4]
        is_int = re.fullmatch(" *-?[0-9]+ *", b) and abs(int(b)) < 2**31
        is_decimal = re.fullmatch(r" *-?([0-9]+\.?[0-9]*|\.[0-9]+) *", d)
        return (
            a or None,
            int(b) if is_int else None,
            c or None,
            float(d) if is_decimal else None,
        )

    expected = [parse_with_python(line) for line in lines]
    df = make_df(spark, [(line,) for line in lines], {"line": "string"})
    field_exprs = [
        text.parse_as_type(csv.field_at("line", i), dtype)
        for i, dtype in enumerate(schema.values())
    ]
    assert (
        rows_of(df.selectExpr(f"inline(array({csv.parse_record('line', schema)}))"))
        == expected
    )
    assert rows_of(df.selectExpr(*field_exprs)) == expected


def test_parses_long_quoted_field_without_truncation(spark):
    long_field = 'say "hi", ' * 50_000
    line = '1,"' + long_field.replace('"', '""') + '"'
    record_expr = csv.parse_record("value", {"a": "int", "b": "string"})
    assert evaluate(spark, f"{record_expr}.b", [line, line + ",surplus"]) == [
        long_field,
        long_field,
    ]
    assert evaluate(spark, csv.field_at("value", 1), [line]) == [long_field]
