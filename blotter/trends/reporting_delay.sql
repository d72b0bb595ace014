WITH delays AS (
    SELECT year, offence_cd, (reported_on - occurred_on)::INT AS delay
    FROM $incidents
    WHERE delay IS NOT NULL
), lists AS (
    SELECT year, offence_cd, count(*) FILTER (delay < 0) AS negative_total,
           count(*) FILTER (delay >= 0) AS n, list(delay ORDER BY delay) FILTER (delay >= 0) AS days
    FROM delays
    GROUP BY ALL
)
SELECT year, offence_cd, negative_total, n AS incidents_total, list_avg(days) AS mean_days,
       days[(n + 1) // 2] AS median_days, days[(95 * n + 99) // 100] AS p95_days,
       days[n] AS max_days
FROM lists
