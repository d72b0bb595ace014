SELECT occurred_on, day_part, count(DISTINCT report_no) AS reports_total
FROM $incidents
WHERE premis_cd = 101 AND occurred_on IS NOT NULL
GROUP BY ALL
