WITH states AS (
    SELECT DISTINCT report_no, published_at, revision_id, change_kind = 'delete' AS is_deleted,
           CASE WHEN change_kind <> 'delete' THEN status_cd END AS status_cd
    FROM incident_revisions
), placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY report_no ORDER BY published_at, revision_id) AS place,
           row_number() OVER (PARTITION BY report_no, is_deleted, status_cd
                              ORDER BY published_at, revision_id) AS place_in_state
    FROM states
), runs AS (
    SELECT report_no, is_deleted, status_cd, min(place) AS first_place,
           min(published_at) AS valid_from, count(*) AS revisions_total
    FROM placed
    GROUP BY report_no, is_deleted, status_cd, place - place_in_state
)
SELECT report_no, (row_number() OVER in_order)::INT AS period_no, is_deleted, status_cd, valid_from,
       lead(valid_from) OVER in_order AS valid_to, revisions_total
FROM runs
WINDOW in_order AS (PARTITION BY report_no ORDER BY first_place)
