WITH cases AS (
    SELECT report_no, reported_on, area
    FROM $described(incidents_2020s)
    WHERE status_cd = 'OP' AND area IS NOT NULL AND reported_on IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY report_no ORDER BY reported_on, area)
), feed AS (
    SELECT report_no, published_at, revision_id, change_kind, status_cd,
           make_timestamp(epoch_us(published_at))::DATE AS published_on
    FROM incident_revisions
), durations AS (
    SELECT area, coalesce(change_kind <> 'delete', false) AS is_closed,
           (coalesce(published_on, (SELECT max(published_on) FROM feed)) - reported_on)::INT AS days
    FROM cases
    LEFT JOIN (FROM feed WHERE change_kind = 'delete' OR status_cd IN ('AR', 'CL', 'RF')) AS ends
        ON ends.report_no = cases.report_no AND published_on >= reported_on
    QUALIFY 1 = row_number() OVER (PARTITION BY cases.report_no ORDER BY published_at, revision_id)
), steps AS (
    SELECT area, days_open, count(*) FILTER (days >= days_open) AS at_risk_total,
           count(*) FILTER (days = days_open AND is_closed) AS closed_total
    FROM (SELECT DISTINCT area, days AS days_open FROM durations WHERE is_closed)
    JOIN durations USING (area)
    GROUP BY ALL
)
SELECT *, product(1 - closed_total / at_risk_total) OVER (PARTITION BY area ORDER BY days_open)
          AS open_share
FROM steps
