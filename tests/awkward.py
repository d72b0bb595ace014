"""A small dataset of edge cases. All data, including the malformed text, is synthetic."""

import csv
import io
import math
import random
from datetime import UTC, date, datetime, timedelta

from blotter.schemas import INCIDENT_SCHEMA
from tests.support import format_date

HOT_POINT = (45.0021, 7.0013)

# Town centres at mid-latitudes, on the antimeridian, on the equator and near the North Pole.
TOWNS = [
    (45.0, 7.0),
    (45.0, 7.0),
    (45.04, 7.05),
    (-16.5, 180.0),
    (0.0, 32.0),
    (88.0, 60.0),
]

ADDRESSES = ["1 Elm St", " 1  ELM st ", "2 Élan Rd", "2 élan Rd", " ", None]

EDGE_CASE_POINTS = [
    (0.0, 0.0),
    (0.0, 7.0),
    (45.0, 0.0),
    (None, None),
    (None, 0.0),
    (None, 7.0),
    (45.0, None),
    (math.nan, 7.0),
    (math.inf, 7.0),
    (131.0, 45.0),
    (45.0, 181.0),
    (-16.5, 180.0),
    (-16.5, -180.0),
]

EDGE_CASE_DATES = [
    None,
    "",
    "NOT KNOWN",
    "2015-03-04",
    "3/4/2015 12:00:00 AM",
    "02/29/2015 12:00:00 AM",
    "02/29/2016 11:59:59 pm",
    "04/31/2015 12:00:00 AM",
    "03/04/2015 00:00:00 AM",
    "03/04/2015 13:00:00 PM",
    "03/04/2015 12:60:00 AM",
    "03/04/0000 12:00:00 AM",
    " 03/04/2015 12:00:00 AM",
    "03/04/2015 12:00:00 AM ",
    "03/04/2015 01:02:03 Pm",
    "٠٣/04/2015 12:00:00 AM",
    "12/31/2009 12:00:00 AM",
]

EDGE_CASE_FIELDS = "| |x| 07 |+5|-0|1.0|1e3|NaN|\t5|99999999999|١٢|7d".split("|")


def generate_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    points = [_random_point_near(rng, town) for town in TOWNS for _ in range(25)]
    older = _make_filings(rng, points, date(2015, 1, 1), 700)
    newer = _make_filings(rng, points, date(2022, 11, 1), 500)
    newer += older[:10] + [
        row | {"status_cd": None, "address": "moved"} for row in older[5:20]
    ]
    return {
        "incidents_2010s": older,
        "incidents_2020s": newer,
        "incident_lines": _make_lines(
            rng, _make_filings(rng, points, date(2015, 11, 1), 300)
        ),
        "incident_revisions": _make_revisions(rng, points, newer),
        "geocodes": _make_geocodes(rng, points),
        "zip_incomes": _make_incomes(),
        "stations": _make_stations(),
    }


def _random_point_near(rng, town) -> tuple[float, float]:
    lon = town[1] + rng.uniform(-0.006, 0.006) / math.cos(math.radians(town[0]))
    return round(town[0] + rng.uniform(-0.006, 0.006), 4), round(
        (lon + 180) % 360 - 180, 4
    )


def _make_incident(rng, points, start_date: date) -> dict:
    def maybe_edge_case(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.1 else default

    day = start_date + timedelta(
        rng.choice([40, rng.randrange(100), rng.randrange(100)])
    )
    reported = format_date(
        day + timedelta(rng.choice([-2, 0, 0, 1, 5, 400])), "03:00:00 PM"
    )
    lat, lon = maybe_edge_case(
        HOT_POINT if rng.random() < 1 / 3 else rng.choice(points), EDGE_CASE_POINTS
    )
    return {
        "report_no": maybe_edge_case(rng.randrange(1, 3000), [7, 7, 7, -5, 2**62]),
        "date_rptd": maybe_edge_case(reported, EDGE_CASE_DATES),
        "date_occ": maybe_edge_case(format_date(day), EDGE_CASE_DATES),
        "time_occ": maybe_edge_case(
            rng.choice(
                [
                    0,
                    10,
                    30,
                    31,
                    459,
                    500,
                    1159,
                    1200,
                    1659,
                    1700,
                    2059,
                    2100,
                    2340,
                    2359,
                ]
            ),
            [None, -1, 499, 1199, 2099, 2400, 2**31 - 1, -(2**31)],
        ),
        "area": maybe_edge_case(rng.randint(1, 7), [None, 0, 99]),
        "area_name": rng.choice(["North", "north", " North", "Nörth", "", None]),
        "district_no": maybe_edge_case(rng.randint(101, 108), [None]),
        "severity": rng.choice([1, 2]),
        "offence_cd": maybe_edge_case(rng.choice([110, 220]), [None, 330]),
        "offence_desc": rng.choice(
            ['THEFT, "PETTY"', "back\\slash", '"', "#1", "😀", "\uffee"]
        ),
        "method_codes": maybe_edge_case(
            " ".join(
                rng.choices(["0100", "100", "0200", "0300", "0400", "0500", ""], k=5)
            ),
            [
                None,
                "",
                "  ",
                " ".join(f"{code:04d}" for code in rng.sample(range(99), 9)),
            ],
        ),
        "vict_age": maybe_edge_case(30, [None, 0, -(2**31), 2**31 - 1]),
        "vict_sex": maybe_edge_case("F", [None, "M"]),
        "vict_descent": maybe_edge_case(
            rng.choice("HHHWX"), [None, None, "-", "h", "H ", "", "Z"]
        ),
        "premis_cd": maybe_edge_case(rng.choice([101, 502]), [None]),
        "weapon_used_cd": rng.choice([None, None, 102, 15, 1000, 1, 210, -1]),
        "status_cd": rng.choice(["OP", "OP", "op", "CL", None]),
        "address": rng.choice(ADDRESSES[:2] if (lat, lon) == HOT_POINT else ADDRESSES),
        "lat": lat,
        "lon": lon,
    }


def _make_filings(rng, points, start_date: date, count: int) -> list[dict]:
    rows = [_make_incident(rng, points, start_date) for _ in range(count)]
    duplicates = rng.choices(rows, k=count // 10)
    renumbered = [
        row | {"report_no": rng.randrange(1, 3000)}
        for row in rng.choices(rows[:9], k=60)
    ]
    refiled = [
        row | {"date_rptd": rng.choice(EDGE_CASE_DATES)}
        for row in rng.choices(rows, k=40)
    ]
    return rows + duplicates + renumbered + refiled


def _make_lines(rng, incidents) -> list[tuple]:
    def to_csv(fields) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    def make_line(row, header: str) -> str:
        fields = [row.get(name) for name in INCIDENT_SCHEMA]
        fields[-2:] = [
            value if value is None else f"{value:.4f}" for value in fields[-2:]
        ]
        if rng.random() < 0.3:
            fields[rng.choice([0, 3, 4, 11, 14, 16, 26, 27])] = rng.choice(
                EDGE_CASE_FIELDS
            )
        line = to_csv(fields)
        offset = rng.randrange(len(line))
        malformed = [
            "",
            " \t",
            ",",
            header,
            header.lower(),
            line[:offset],
            line[:offset] + '"' + line[offset:],
            line + ",surplus",
            line.rpartition(",")[0] + ',"',
            line.rpartition(",")[0] + ',"7.001',
            line.replace(",101,", ',"101",'),
        ]
        return rng.choice(malformed) if rng.random() < 0.3 else line

    headers = {
        "plain.csv": to_csv(name.upper().replace("_", " ") for name in INCIDENT_SCHEMA),
        "dir/with [odd] name*.csv": to_csv(f" {name}, é " for name in INCIDENT_SCHEMA),
        "_narrow.csv": "No,,When",
        "headless.csv": to_csv(incidents[0].get(name) for name in INCIDENT_SCHEMA),
    }
    lines = [("only header.csv", 1, "A,B")]
    for i, (name, header) in enumerate(headers.items()):
        texts = [
            header,
            *(make_line(row, header) for row in incidents[i :: len(headers)]),
        ]
        lines += [
            (name, 5 + 3 * line_index, text) for line_index, text in enumerate(texts)
        ]
    rng.shuffle(lines)
    return lines


def _make_revisions(rng, points, incidents) -> list[dict]:
    start = datetime(2022, 11, 1, tzinfo=UTC)
    report_numbers = (
        [row["report_no"] for row in incidents[:90]] + [7] * 45 + [9001, 9002]
    )
    revisions = []
    for revision_id in rng.sample(range(1000), 300):
        kind = rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE"])
        row = {} if kind == "delete" else _make_incident(rng, points, start.date())
        published_at = start + timedelta(
            days=rng.randrange(110), microseconds=rng.choice([0, -1])
        )
        change = {
            "revision_id": revision_id,
            "published_at": published_at,
            "change_kind": kind,
        }
        revisions.append(row | change | {"report_no": rng.choice(report_numbers)})
    return revisions + rng.choices(revisions, k=30)


def _make_geocodes(rng, points) -> list[tuple]:
    valid = ["00042", " 10001 ", *(str(code) for code in range(10001, 10013))]
    invalid = [
        None,
        "n/a",
        "10001-0001",
        "10001;10002",
        "1000",
        "\t10001",
        "10001\n",
        "+1000",
    ]
    locations = [HOT_POINT] * 20 + EDGE_CASE_POINTS + rng.choices(points, k=200)
    return [
        (*point, rng.choice(valid if rng.random() < 0.8 else invalid))
        for point in locations
    ]


def _make_incomes() -> list[tuple]:
    incomes = [
        (42, "$0"),
        (10001, "$50,000"),
        (10001, "$50,000"),
        (10001, "$91,000"),
        (10001, "---"),
        (10002, "$91,000"),
        (10003, "$91,000"),
        (10004, "$1,234.50"),
        (10005, " $ 20,000 "),
        (10006, "$20,000"),
        (10007, "-20000"),
        (10008, "$2,147,483,648"),
        (10009, None),
        (10010, "٣٠٠"),
        (99999, "$2,147,483,647"),
        (123456, "$1"),
        (None, "$5"),
    ]
    return [(zip_code, "Somewhere", income) for zip_code, income in incomes]


def _make_stations() -> list[tuple]:
    stations = [
        (HOT_POINT, "CENTRAL", 1),
        (HOT_POINT, "CENTRAL TWIN", 2),
        ((45.03, 7.04), "HILL", 2),
        ((45.06, 6.95), "CENTRAL", 3),
        ((-16.52, -179.99), None, 4),
        ((95.0, 7.0), "NOWHERE", 5),
        ((0.03, 32.0), "ÉQUATEUR", 6),
        ((0.05, 32.0), None, 6),
        ((60.0, 10.0), "IDLE", 50),
    ]
    return [
        (lon, lat, 100 - i, division, "1 Main St", precinct)
        for i, ((lat, lon), division, precinct) in enumerate(stations)
    ]
