WITH events AS (
    SELECT lat, lon, occurred_on, count(*) AS incidents_total
    FROM $incidents
    WHERE is_located AND is_firearm AND occurred_on IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT a.*, b.lat AS y, b.lon AS x, b.incidents_total AS followers
    FROM events AS a
    LEFT JOIN events AS b
      ON b.occurred_on BETWEEN a.occurred_on + 1 AND a.occurred_on + 14
     AND b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003
)
SELECT lat, lon, occurred_on, incidents_total,
       coalesce(sum(followers) FILTER (lat = y AND lon = x), 0)::BIGINT AS same_point_total,
       coalesce(sum(followers) FILTER ((lat <> y OR lon <> x) AND km <= 0.25), 0)::BIGINT
           AS nearby_total
FROM $measured(pairs)
GROUP BY ALL
