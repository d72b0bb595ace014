WITH kept AS (
    SELECT area, date_trunc('month', occurred_on)::DATE AS month_start, report_no
    FROM $incidents
    WHERE area IS NOT NULL AND occurred_on IS NOT NULL
), calendar AS (
    SELECT area,
           unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)
                   FROM kept))::DATE AS month_start
    FROM (SELECT DISTINCT area FROM kept)
), months AS (
    SELECT area, month_start, count(report_no) AS incidents_total
    FROM calendar LEFT JOIN kept USING (area, month_start)
    GROUP BY ALL
)
SELECT *,
       incidents_total - lag(incidents_total, 12) OVER (PARTITION BY area ORDER BY month_start)
           AS change_on_year,
       CASE WHEN count(*) OVER twelve = 12 THEN sum(incidents_total) OVER twelve END::BIGINT
           AS trailing_total,
       (sum(incidents_total) OVER this_year)::BIGINT AS year_to_date
FROM months
WINDOW twelve AS (PARTITION BY area ORDER BY month_start ROWS 11 PRECEDING),
       this_year AS (PARTITION BY area, year(month_start) ORDER BY month_start)
