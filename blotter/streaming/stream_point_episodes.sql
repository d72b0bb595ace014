WITH days AS (
    SELECT lat, lon, occurred_on, count(*) AS total,
           occurred_on - lag(occurred_on) OVER (PARTITION BY lat, lon ORDER BY occurred_on) AS gap
    FROM $incidents
    WHERE is_located AND occurred_on IS NOT NULL
    GROUP BY lat, lon, occurred_on
), started AS (
    SELECT *, max(occurred_on) FILTER (gap IS NULL OR gap > 7)
                  OVER (PARTITION BY lat, lon ORDER BY occurred_on) AS first_day
    FROM days
)
SELECT lat, lon, first_day, max(occurred_on) AS last_day, sum(total)::BIGINT AS incidents_total
FROM started
GROUP BY ALL
