WITH verdicts AS (
    SELECT source,
           [occurred_on IS NULL,
            CASE source WHEN '2010s' THEN year NOT BETWEEN 2010 AND 2019 ELSE year < 2020 END,
            NOT is_timed,
            NOT is_located,
            area IS NULL OR area NOT IN (SELECT prec FROM stations),
            NOT regexp_full_match(vict_descent, '[ABCDFGHIJKLOPSUVWXZ]')] AS fails
    FROM $incidents
), checks AS (
    SELECT source, unnest(range(1, 7)) AS place,
           unnest(['bad_date', 'wrong_period', 'bad_time', 'bad_point', 'unknown_area',
                   'unknown_descent']) AS rule
    FROM (VALUES ('2010s'), ('2020s')) AS sources(source)
)
SELECT source, rule, count(fails) AS rows_checked, count(*) FILTER (fails[place]) AS rows_failed
FROM checks LEFT JOIN verdicts USING (source)
GROUP BY ALL
