WITH pairs AS (
    SELECT zip_code, income, $descent AS victim_descent
    FROM $described(incidents_2010s)
    JOIN $point_zips USING (lat, lon)
    JOIN $income_rows USING (zip_code)
    WHERE year = 2015 AND vict_descent IS NOT NULL AND income IS NOT NULL
), zips AS (
    SELECT zip_code, max(income) AS income FROM pairs GROUP BY ALL
), chosen AS (
    (SELECT 'highest' AS income_group, zip_code FROM zips ORDER BY income DESC, zip_code LIMIT 3)
    UNION ALL
    (SELECT 'lowest', zip_code FROM zips ORDER BY income, zip_code LIMIT 3)
)
SELECT income_group, victim_descent, count(*) AS total_victims
FROM pairs JOIN chosen USING (zip_code)
GROUP BY ALL
