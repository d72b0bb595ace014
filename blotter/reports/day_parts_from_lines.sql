SELECT day_part, count(*) AS incidents_total FROM $records WHERE premis_cd = 101 GROUP BY ALL
