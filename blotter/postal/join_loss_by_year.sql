WITH outcomes AS (
    SELECT year,
           CASE WHEN vict_descent IS NULL THEN 'no_descent'
                WHEN points.lat IS NULL THEN 'no_geocode'
                WHEN points.zip_code IS NULL THEN 'no_zip'
                WHEN incomes.zip_code IS NULL THEN 'zip_not_listed'
                WHEN median_income IS NULL THEN 'no_income'
                ELSE 'kept' END AS outcome
    FROM $incidents
    LEFT JOIN $point_zips AS points USING (lat, lon)
    LEFT JOIN $incomes AS incomes USING (zip_code)
)
SELECT year, outcome, count(*) AS incidents_total,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM outcomes
GROUP BY year, outcome
