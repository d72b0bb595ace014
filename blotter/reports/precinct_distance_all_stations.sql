WITH pairs AS (
    SELECT prec, division, lat, lon, y, x
    FROM $records JOIN stations ON area = prec
    WHERE is_firearm AND (lat <> 0 OR lon <> 0)
)
SELECT prec, min(division) AS division, count(*) AS incidents_total,
       round(avg(km), 4) AS average_distance
FROM $measured(pairs)
GROUP BY prec
