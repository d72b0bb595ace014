WITH cells AS (
    SELECT cell_y, cell_x, count(*) AS incidents_total, count(*) OVER () AS n,
           avg(count(*)) OVER () AS m, stddev_pop(count(*)) OVER () AS s
    FROM $incidents
    WHERE is_located
    GROUP BY cell_y, cell_x
), around AS (
    SELECT own.*, count(*) AS w, sum(near.incidents_total) AS t
    FROM cells AS own
    JOIN cells AS near
      ON near.cell_y BETWEEN own.cell_y - 1 AND own.cell_y + 1
     AND near.cell_x BETWEEN own.cell_x - 1 AND own.cell_x + 1
    GROUP BY ALL
)
SELECT cell_y, cell_x, incidents_total, w::INT AS near_cells, t::BIGINT AS near_total,
       CASE WHEN s > 0 AND w < n THEN (t - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) END
           AS z_score
FROM around
