WITH RECURSIVE busy AS (
    SELECT year, cell_y, cell_x, count(*) AS incidents_total
    FROM $incidents
    WHERE is_located AND year IS NOT NULL
    GROUP BY year, cell_y, cell_x
    QUALIFY count(*) >= avg(count(*)) OVER (PARTITION BY year)
), reached AS (
    SELECT *, cell_y AS y, cell_x AS x, incidents_total AS total FROM busy
    UNION
    SELECT reached.year, reached.cell_y, reached.cell_x, reached.incidents_total,
           busy.cell_y, busy.cell_x, busy.incidents_total
    FROM reached
    JOIN busy
      ON busy.year = reached.year AND abs(busy.cell_y - y) <= 1 AND abs(busy.cell_x - x) <= 1
)
SELECT year, cell_y, cell_x, incidents_total, min(y) AS zone_y, first(x ORDER BY y, x) AS zone_x,
       count(*) AS zone_cells, sum(total)::BIGINT AS zone_total
FROM reached
GROUP BY ALL
