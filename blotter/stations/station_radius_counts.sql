WITH pairs AS (
    SELECT fid, area = prec AS is_own, is_firearm, lat, lon, y, x
    FROM $incidents JOIN $sites ON y BETWEEN lat - 0.1 AND lat + 0.1
    WHERE is_located
), circles AS (
    SELECT fid, unnest([1, 2, 5, 10]) AS radius_km, division FROM stations
)
SELECT circles.*, count(km) AS incidents_total, count(*) FILTER (is_own) AS own_total,
       count(*) FILTER (is_firearm) AS firearm_total
FROM circles
LEFT JOIN $measured(pairs) AS near ON near.fid = circles.fid AND km <= radius_km
GROUP BY ALL
