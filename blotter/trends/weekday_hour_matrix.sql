WITH timed AS (
    SELECT area, isodow(occurred_on) AS weekday, time_occ // 100 AS hour, report_no
    FROM $incidents
    WHERE area IS NOT NULL AND occurred_on IS NOT NULL AND is_timed
), weeks AS (
    SELECT area, weekday, unnest(range(24))::INT AS hour
    FROM (SELECT area, unnest(range(1, 8))::INT AS weekday FROM (SELECT DISTINCT area FROM timed))
)
SELECT area, weeks.weekday, weeks.hour, count(report_no) AS incidents_total,
       count(report_no) / sum(count(report_no)) OVER (PARTITION BY area) AS share
FROM weeks LEFT JOIN timed USING (area, weekday, hour)
GROUP BY 1, 2, 3
