WITH points AS (
    SELECT year, count(*) AS total
    FROM $incidents
    WHERE is_located AND year IS NOT NULL
    GROUP BY year, lat, lon
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY year) AS n, sum(total) OVER (PARTITION BY year) AS t,
           row_number() OVER rising AS i, sum(total) OVER rising AS up_to_here
    FROM points
    WINDOW rising AS (PARTITION BY year ORDER BY total ROWS UNBOUNDED PRECEDING)
)
SELECT year, n AS points_total, t::BIGINT AS incidents_total, max(total) AS top_point_total,
       count(*) FILTER (t - up_to_here < t / 2) AS points_for_half,
       sum((2 * i - n - 1) * total) / (n * t) AS gini
FROM placed
GROUP BY year, n, t
