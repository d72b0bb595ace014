"""DuckDB reference queries for validating job results on small datasets.

Each job with an exact expected result has a ``.sql`` file of the same name next to its code. The
queries use naive algorithms, such as comparing all pairs, and share no logic with the Spark jobs.
They read the input tables as views. The macros ``$name`` and ``$name(argument)`` expand to the SQL
fragments below, where ``@`` is the argument placeholder.
"""

import re
from pathlib import Path

PARSE_TIMESTAMP = """
CASE WHEN regexp_full_match(@, '(?i)([0-9]{2}/){2}[0-9]{4} (0[1-9]|1[0-2])(:[0-5][0-9]){2} [AP]M')
          AND (@)[7:10] <> '0000'
     THEN try_strptime(upper(@), '%m/%d/%Y %I:%M:%S %p') END"""

PARSE_INTEGER = "CASE WHEN regexp_full_match(@, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(@) AS BIGINT) END"

PARSE_DECIMAL = """
CASE WHEN regexp_full_match(@, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
     THEN TRY_CAST(trim(@) AS DOUBLE) END"""

INCIDENT_COLUMNS = """
report_no, date_rptd, date_occ, time_occ, area, area_name, district_no, severity, offence_cd,
offence_desc, method_codes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc,
weapon_used_cd, weapon_desc, status_cd, status_desc, offence_cd_1, offence_cd_2, offence_cd_3,
offence_cd_4, address, cross_street, lat, lon"""

# An incident table with the derived columns that the jobs use.
WITH_DERIVED_COLUMNS = """(
SELECT *,
       CAST($timestamp(date_occ) AS DATE) AS occurred_on,
       CAST(year(occurred_on) AS INT) AS year,
       CAST($timestamp(date_rptd) AS DATE) AS reported_on,
       coalesce(time_occ BETWEEN 0 AND 2359 AND time_occ % 100 < 60, false) AS is_timed,
       coalesce(abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0), false) AS is_located,
       coalesce(CAST(weapon_used_cd AS VARCHAR) LIKE '1%', false) AS is_firearm,
       TRY_CAST(floor(lat * 200) AS INT) AS cell_y,
       TRY_CAST(floor(lon * 200) AS INT) AS cell_x,
       CASE WHEN time_occ BETWEEN 500 AND 1199 THEN 'morning'
            WHEN time_occ BETWEEN 1200 AND 1699 THEN 'afternoon'
            WHEN time_occ BETWEEN 1700 AND 2099 THEN 'evening'
            ELSE 'night' END AS day_part
FROM @)"""

ALL_PERIODS = """(
SELECT '2010s' AS source, * FROM incidents_2010s
UNION ALL SELECT '2020s', * FROM incidents_2020s)"""

INCIDENTS = "$described($periods)"

# Maps each descent code to its label.
DESCENT_LABEL = """
CASE WHEN vict_descent IS NOT NULL THEN CASE vict_descent
    WHEN 'A' THEN 'Other Asian' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Chinese'
    WHEN 'D' THEN 'Cambodian' WHEN 'F' THEN 'Filipino' WHEN 'G' THEN 'Guamanian'
    WHEN 'H' THEN 'Hispanic/Latin/Mexican' WHEN 'I' THEN 'American Indian/Alaskan Native'
    WHEN 'J' THEN 'Japanese' WHEN 'K' THEN 'Korean' WHEN 'L' THEN 'Laotian' WHEN 'O' THEN 'Other'
    WHEN 'P' THEN 'Pacific Islander' WHEN 'S' THEN 'Samoan' WHEN 'U' THEN 'Hawaiian'
    WHEN 'V' THEN 'Vietnamese' WHEN 'W' THEN 'White' WHEN 'X' THEN 'Unknown'
    WHEN 'Z' THEN 'Asian Indian' ELSE 'Unknown' END END"""

CSV_FIELDS = """
list_transform(
    regexp_extract_all(',' || @, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
    lambda raw: nullif(
        CASE WHEN raw LIKE '"%'
             THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
                  || regexp_extract(raw, '(?s)^"(?:[^"]|"")*"?(.*)', 1)
             ELSE raw END, ''))"""

LINES = """(
SELECT *,
       raw_line = first(raw_line) OVER (PARTITION BY file_name ORDER BY line_no) AS is_header,
       trim(raw_line, ' ' || chr(9)) = '' AS is_blank,
       len(regexp_extract_all(raw_line, '"')) % 2 = 1 AS has_odd_quotes,
       $fields(raw_line) AS f
FROM incident_lines)"""

TYPED_LINES = """(
SELECT *, $integer(f[1]) AS report_no, f[2] AS date_rptd, f[3] AS date_occ, $int(f[4]) AS time_occ,
       $int(f[5]) AS area, f[6] AS area_name, $int(f[7]) AS district_no, $int(f[8]) AS severity,
       $int(f[9]) AS offence_cd, f[10] AS offence_desc, f[11] AS method_codes,
       $int(f[12]) AS vict_age, f[13] AS vict_sex, f[14] AS vict_descent, $int(f[15]) AS premis_cd,
       f[16] AS premis_desc, $int(f[17]) AS weapon_used_cd, f[18] AS weapon_desc,
       f[19] AS status_cd, f[20] AS status_desc, $int(f[21]) AS offence_cd_1,
       $int(f[22]) AS offence_cd_2, $int(f[23]) AS offence_cd_3, $int(f[24]) AS offence_cd_4,
       f[25] AS address, f[26] AS cross_street, $decimal(f[27]) AS lat, $decimal(f[28]) AS lon
FROM $lines)"""

RECORDS = (
    "(SELECT * FROM $described($typed_lines) WHERE NOT is_header AND NOT is_blank)"
)

GEOCODE_ROWS = """(
SELECT lat, lon,
       CASE WHEN regexp_full_match(zipcode, ' *[0-9]{5} *')
            THEN TRY_CAST(zipcode AS INT) END AS zip_code
FROM geocodes WHERE lat IS NOT NULL AND lon IS NOT NULL)"""

POINT_ZIPS = (
    "(SELECT lat, lon, min(zip_code) AS zip_code FROM $geocode_rows GROUP BY ALL)"
)

INCOME_ROWS = """(
SELECT zip_code,
       TRY_CAST(regexp_replace(estimated_median_income, '[^0-9]', '', 'g') AS INT) AS income
FROM zip_incomes)"""

INCOMES = (
    "(SELECT zip_code, max(income) AS median_income FROM $income_rows GROUP BY ALL)"
)

VALID_STATIONS = "(SELECT x, y, fid, division, prec FROM stations WHERE abs(y) <= 90 AND abs(x) <= 180)"

LATEST_REVISIONS = """(
SELECT * FROM incident_revisions
QUALIFY 1 = row_number() OVER (PARTITION BY report_no ORDER BY published_at DESC, revision_id DESC)
)"""

# Adds the distance ``km`` from (lat, lon) to (y, x), using Vincenty's iterative formula.
WITH_DISTANCES = """(
WITH RECURSIVE ends AS (
    SELECT DISTINCT lat, lon, y, x, 1 / 298.257223563e0 AS f, radians(x - lon) AS gap,
           atan((1 - f) * tan(radians(lat))) AS u, atan((1 - f) * tan(radians(y))) AS v
    FROM @ WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND abs(y) <= 90 AND abs(x) <= 180
), steps AS (
    SELECT *, 0 AS step, gap AS turn, 0e0 AS km FROM ends
    UNION ALL
    SELECT lat, lon, y, x, f, gap, u, v, step + 1,
           gap + (1 - c) * f * sin_a * (arc + c * sin_s * (mid + c * cos_s * (2 * mid ** 2 - 1))),
           6378.137 * (1 - f) * a * (arc - b * sin_s * (mid + b / 4 * (cos_s * (2 * mid ** 2 - 1)
               - b / 6 * mid * (4 * sin_s ** 2 - 3) * (4 * mid ** 2 - 3))))
    FROM (
        SELECT *, CASE WHEN cos2_a > 0 THEN cos_s - 2 * sin(u) * sin(v) / cos2_a ELSE 0 END AS mid,
               f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a)) AS c,
               cos2_a * (1 / (1 - f) ** 2 - 1) AS k,
               1 + k / 16384 * (4096 + k * (-768 + k * (320 - 175 * k))) AS a,
               k / 1024 * (256 + k * (-128 + k * (74 - 47 * k))) AS b
        FROM (
            SELECT *, atan2(sin_s, cos_s) AS arc,
                   CASE WHEN sin_s > 0 THEN cos(u) * cos(v) * sin(turn) / sin_s ELSE 0 END AS sin_a,
                   1 - sin_a ** 2 AS cos2_a
            FROM (
                SELECT *, sin(u) * sin(v) + cos(u) * cos(v) * cos(turn) AS cos_s,
                       sqrt((cos(v) * sin(turn)) ** 2
                            + (cos(u) * sin(v) - sin(u) * cos(v) * cos(turn)) ** 2) AS sin_s
                FROM steps WHERE step < 12)))
)
SELECT * FROM @
LEFT JOIN (SELECT lat, lon, y, x, km FROM steps WHERE step = 12) USING (lat, lon, y, x))"""

BUSIEST_MONTHS = """(
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY crime_total DESC) AS INT) AS ranking
FROM (
    SELECT lpad(CAST(year(occurred_on) AS VARCHAR), 4, '0') AS year,
           strftime(occurred_on, '%m') AS month, count(*) AS crime_total
    FROM @ GROUP BY 1, 2)
QUALIFY ranking <= 3)"""

_SQL_FRAGMENTS = {
    "timestamp": PARSE_TIMESTAMP,
    "integer": PARSE_INTEGER,
    "int": "TRY_CAST($integer(@) AS INT)",
    "decimal": PARSE_DECIMAL,
    "columns": INCIDENT_COLUMNS,
    "described": WITH_DERIVED_COLUMNS,
    "periods": ALL_PERIODS,
    "incidents": INCIDENTS,
    "descent": DESCENT_LABEL,
    "fields": CSV_FIELDS,
    "lines": LINES,
    "typed_lines": TYPED_LINES,
    "records": RECORDS,
    "geocode_rows": GEOCODE_ROWS,
    "point_zips": POINT_ZIPS,
    "income_rows": INCOME_ROWS,
    "incomes": INCOMES,
    "sites": VALID_STATIONS,
    "winners": LATEST_REVISIONS,
    "measured": WITH_DISTANCES,
    "busiest_months_of": BUSIEST_MONTHS,
}


def build_statements() -> dict[str, str]:
    """Return the fully expanded reference queries, keyed by job name.

    A query can also reference another job's query as ``$name``.
    """
    templates = {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("*/*.sql"))
    }
    fragments = _SQL_FRAGMENTS | {name: f"({sql})" for name, sql in templates.items()}

    def expand_macros(sql: str) -> str:
        return re.sub(
            r"\$(\w+)(?:\(([^()]*)\))?",
            lambda match: expand_macros(
                fragments[match[1]].replace("@", match[2] or "@")
            ),
            sql,
        )

    return {name: expand_macros(sql) for name, sql in templates.items()}
