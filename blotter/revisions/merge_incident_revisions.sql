SELECT $columns, revision_id FROM $winners WHERE change_kind <> 'delete'
UNION ALL
SELECT *, NULL FROM incidents_2020s ANTI JOIN incident_revisions USING (report_no)
