WITH starts AS (
    SELECT zip_code, is_firearm, occurred_on - unnest(range(28))::INT AS period_start
    FROM $incidents JOIN $point_zips USING (lat, lon)
    WHERE zip_code IS NOT NULL
)
SELECT zip_code, period_start, count(*) AS incidents_total,
       count(*) FILTER (is_firearm) AS firearm_total
FROM starts
WHERE dayname(period_start) = 'Monday'
GROUP BY ALL
