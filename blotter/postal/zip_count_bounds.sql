WITH candidates AS (
    SELECT row_id, zip_code, count(*) AS pairs, count(*) OVER (PARTITION BY row_id) AS choices
    FROM (SELECT row_number() OVER () AS row_id, lat, lon FROM $periods)
    JOIN $geocode_rows USING (lat, lon)
    WHERE zip_code IS NOT NULL
    GROUP BY row_id, zip_code
)
SELECT zip_code, sum(pairs)::BIGINT AS pairs_total, count(*) AS possible_total,
       count(*) FILTER (choices = 1) AS certain_total, sum(1 / choices) AS shared_total
FROM candidates
GROUP BY ALL
