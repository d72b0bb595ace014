SELECT * FROM $merge_incident_revisions
