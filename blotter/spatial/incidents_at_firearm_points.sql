WITH kept AS (
    SELECT *, left(occurred_on::VARCHAR, 7) AS year_month FROM $incidents WHERE is_located
)
SELECT report_no, year_month, lat, lon, offence_cd
FROM kept
SEMI JOIN (SELECT * FROM kept WHERE is_firearm) USING (lat, lon, year_month)
WHERE NOT is_firearm
