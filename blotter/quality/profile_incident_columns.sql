WITH cells AS (
    SELECT * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM $periods)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ($columns))
), kinds AS (
    SELECT unnest(['2010s', '2020s']) AS source, column_name, column_type
    FROM (DESCRIBE incidents_2010s)
), typed AS (
    SELECT kinds.source, kinds.column_name, cells.source IS NOT NULL AS is_row,
           CASE WHEN column_type = 'DOUBLE' AND cell = '-0.0' THEN '0.0' ELSE cell END AS cell,
           CASE WHEN column_type <> 'VARCHAR' THEN TRY_CAST(cell AS DOUBLE) END AS number,
           CASE WHEN column_type = 'VARCHAR' THEN length(cell) END AS letters
    FROM kinds LEFT JOIN cells USING (source, column_name)
)
SELECT source, column_name,
       count(*) FILTER (is_row) AS rows_total,
       count(*) FILTER (is_row AND cell IS NULL) AS null_values,
       count(DISTINCT cell) AS distinct_values,
       min(number) FILTER (NOT isnan(number)) AS min_number,
       max(number) FILTER (NOT isnan(number)) AS max_number,
       max(letters)::INT AS max_length
FROM typed
GROUP BY ALL
