WITH entries AS (
    SELECT occurred_on, area, 1 AS stored,
           (report_no IN (SELECT report_no FROM incident_revisions))::INT AS removed, 0 AS added
    FROM $described(incidents_2020s)
    UNION ALL
    SELECT occurred_on, area, 0, 0, 1 FROM $described($winners) WHERE change_kind <> 'delete'
)
SELECT left(occurred_on::VARCHAR, 7) AS year_month, area,
       sum(stored)::BIGINT AS before_total,
       sum(removed)::BIGINT AS removed_total,
       sum(added)::BIGINT AS added_total,
       sum(stored - removed + added)::BIGINT AS after_total
FROM entries
GROUP BY ALL
