WITH points AS (
    SELECT lat, lon, cell_y, cell_x, count(*) AS weight,
           least(2 + 1 / cos(radians(least(abs(lat) + 0.01, 90))), 36000)::INT AS reach
    FROM $incidents
    WHERE is_located
    GROUP BY lat, lon, cell_y, cell_x
), pairs AS (
    SELECT DISTINCT lat, lon, weight, node_y, (step + 108000) % 72000 - 36000 AS node_x,
           node_y / 200 AS y, node_x / 200 AS x
    FROM (SELECT *, unnest(range(cell_x - reach, cell_x + reach + 1)) AS step
          FROM (SELECT *, unnest(range(cell_y - 1, cell_y + 3)) AS node_y FROM points))
)
SELECT node_y::INT AS node_y, node_x::INT AS node_x,
       sum(weight * 3 / (pi() * 0.25) * (1 - km * km / 0.25) ** 2) AS density
FROM $measured(pairs)
WHERE km < 0.5
GROUP BY ALL
HAVING density >= 0.01
