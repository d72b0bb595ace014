WITH kept AS (
    SELECT cell_y, cell_x, year, count(*) OVER () AS n, avg(year) OVER () AS mean,
           var_pop(year) OVER () AS variance
    FROM $incidents
    WHERE is_located AND year IS NOT NULL
)
SELECT cell_y, cell_x, count(*) AS incidents_total, avg(year - mean) AS years_later,
       sum(year - mean) / nullif(sqrt(count(*) * (1 - count(*) / n) * variance), 0) AS z_score,
       CASE WHEN z_score >= 3 THEN 'rising' WHEN z_score <= -3 THEN 'falling'
            ELSE 'steady' END AS trend
FROM kept
GROUP BY cell_y, cell_x, n, variance
