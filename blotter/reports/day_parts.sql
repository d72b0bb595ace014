SELECT day_part, count(*) AS incidents_total FROM $incidents WHERE premis_cd = 101 GROUP BY ALL
