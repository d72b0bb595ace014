WITH RECURSIVE events AS (
    SELECT lat, lon, occurred_on, count(*) AS total,
           row_number() OVER (ORDER BY occurred_on, lat, lon) AS id
    FROM $incidents
    WHERE is_located AND is_firearm AND occurred_on IS NOT NULL
    GROUP BY lat, lon, occurred_on
), pairs AS (
    SELECT a.id AS start_id, b.id AS end_id, a.lat, a.lon, b.lat AS y, b.lon AS x
    FROM events AS a
    JOIN events AS b
      ON b.occurred_on BETWEEN a.occurred_on - 7 AND a.occurred_on + 7
     AND b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003
), links AS MATERIALIZED (
    SELECT start_id, end_id FROM $measured(pairs) WHERE km <= 0.25
), reached AS (
    SELECT id, id AS member_id FROM events
    UNION
    SELECT id, end_id FROM reached JOIN links ON start_id = member_id
)
SELECT own.lat, own.lon, own.occurred_on,
       min(mate.occurred_on) AS chain_day,
       arg_min(mate.lat, mate.id) AS chain_lat,
       arg_min(mate.lon, mate.id) AS chain_lon,
       max(mate.occurred_on) AS chain_last_day,
       sum(mate.total)::BIGINT AS chain_total
FROM reached JOIN events AS own USING (id) JOIN events AS mate ON mate.id = member_id
GROUP BY ALL
