SELECT DISTINCT revision_id, reported_on, report_no, change_kind,
       (make_timestamp(epoch_us(published_at))::DATE - reported_on)::INT AS days_after
FROM (SELECT report_no, reported_on FROM $described(incidents_2020s))
JOIN incident_revisions USING (report_no)
WHERE days_after BETWEEN 0 AND 30
