WITH zips AS (
    SELECT year, zip_code, median_income, count(*) AS total_victims
    FROM $incidents JOIN $point_zips USING (lat, lon) JOIN $incomes USING (zip_code)
    WHERE vict_descent IS NOT NULL AND year IS NOT NULL AND median_income IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *, 'highest' AS income_group,
           row_number() OVER (PARTITION BY year ORDER BY median_income DESC, zip_code) AS place
    FROM zips
    UNION ALL
    SELECT *, 'lowest', row_number() OVER (PARTITION BY year ORDER BY median_income, zip_code)
    FROM zips
)
SELECT year, income_group, place::INT AS place, zip_code, median_income, total_victims
FROM placed
WHERE place <= 3
