WITH counts AS (
    SELECT report_no,
           count(*) FILTER (source = '2010s') AS rows_2010s,
           count(*) FILTER (source = '2020s') AS rows_2020s
    FROM $periods GROUP BY ALL HAVING rows_2010s > 0 AND rows_2020s > 0
), shared AS (
    SELECT report_no, count(*) AS versions
    FROM (SELECT * FROM incidents_2010s INTERSECT SELECT * FROM incidents_2020s)
    GROUP BY ALL
), cells AS (
    SELECT report_no, generate_subscripts(texts, 1) AS place, unnest(texts) AS cell
    FROM (
        SELECT report_no, list_value(UNPACK(CAST(COLUMNS(*) AS VARCHAR))) AS texts
        FROM (SELECT * EXCLUDE (source) FROM $periods SEMI JOIN counts USING (report_no)))
), differing AS (
    SELECT report_no,
           string_agg(regexp_extract_all('$columns', '\w+')[place], ',' ORDER BY place) AS listed
    FROM (SELECT report_no, place FROM cells GROUP BY ALL HAVING count(DISTINCT [cell]) > 1)
    GROUP BY ALL
)
SELECT report_no, rows_2010s, rows_2020s, coalesce(versions, 0) AS shared_versions,
       coalesce(listed, '') AS differing_columns
FROM counts LEFT JOIN shared USING (report_no) LEFT JOIN differing USING (report_no)
