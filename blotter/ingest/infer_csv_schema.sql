WITH lines AS (
    SELECT * FROM $lines
), headers AS (
    SELECT file_name, generate_subscripts(f, 1) AS place, coalesce(unnest(f), '') AS header_text
    FROM (SELECT DISTINCT file_name, f FROM lines WHERE is_header)
), cells AS (
    SELECT file_name, place, header_text, line_no, f[place] AS cell
    FROM headers
    LEFT JOIN (SELECT * FROM lines WHERE NOT is_header AND NOT is_blank) USING (file_name)
)
SELECT file_name, (place - 1)::INT AS field_no, header_text,
       lower(trim(regexp_replace(header_text, '[^A-Za-z0-9]+', '_', 'g'), '_')) AS column_name,
       CASE count(cell) WHEN 0 THEN 'string'
            WHEN count($int(cell)) THEN 'int'
            WHEN count($integer(cell)) THEN 'bigint'
            WHEN count($decimal(cell)) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_no) - count(cell) AS empty_values
FROM cells
GROUP BY file_name, place, header_text
