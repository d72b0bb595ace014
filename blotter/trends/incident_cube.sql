SELECT grouping_id(year, area, day_part)::INT AS rolled_up, year, area, day_part,
       count(*) AS incidents_total,
       count(DISTINCT report_no) AS reports_total,
       count(*) FILTER (is_firearm) AS firearm_total,
       count(*) FILTER (premis_cd = 101) AS roadway_total
FROM $incidents
GROUP BY CUBE (year, area, day_part)
HAVING count(*) > 0
