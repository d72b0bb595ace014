WITH coded AS (
    SELECT *, month(occurred_on) AS month,
           count(*) OVER (PARTITION BY zip_code, year, month(occurred_on)) AS month_total
    FROM $incidents JOIN $point_zips USING (lat, lon) LEFT JOIN $incomes USING (zip_code)
    WHERE zip_code IS NOT NULL AND year IS NOT NULL
)
SELECT zip_code, year, median_income, count(*) AS incidents_total,
       count(*) FILTER (is_firearm) AS firearm_total,
       count(*) FILTER (day_part = 'night') AS night_total,
       count(DISTINCT (lat, lon)) AS points_total,
       first(month ORDER BY month_total DESC, month)::INT AS busiest_month
FROM coded
GROUP BY ALL
