SELECT area, offence_desc, count(*) FILTER (is_period) AS period_total,
       count(*) FILTER (NOT is_period) AS extract_total, count(DISTINCT report_no) AS reports_total,
       count(*) FILTER (status_cd = 'AR') AS arrest_total,
       avg(vict_age) FILTER (vict_age > 0) AS mean_age
FROM (SELECT true AS is_period, $columns FROM $periods UNION ALL SELECT false, $columns FROM $records)
GROUP BY ALL
