WITH pairs AS (
    SELECT division, lat, lon, y, x
    FROM $incidents JOIN stations ON area = prec
    WHERE is_firearm AND (lat <> 0 OR lon <> 0)
)
SELECT division, count(*) AS incidents_total, round(avg(km), 4) AS average_distance
FROM $measured(pairs)
GROUP BY ALL
