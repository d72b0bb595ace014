WITH victims AS (
    SELECT year, zip_code, median_income, $descent AS victim_descent
    FROM $incidents JOIN $point_zips USING (lat, lon) JOIN $incomes USING (zip_code)
    WHERE vict_descent IS NOT NULL AND year IS NOT NULL AND median_income IS NOT NULL
), bands AS (
    SELECT zip_code,
           (5 * (row_number() OVER (ORDER BY median_income, zip_code) - 1) // count(*) OVER ()
            + 1)::INT AS income_band
    FROM (SELECT DISTINCT zip_code, median_income FROM victims)
)
SELECT year, income_band, victim_descent, count(*) AS total_victims,
       count(*) / sum(count(*)) OVER (PARTITION BY year, income_band) AS share
FROM victims JOIN bands USING (zip_code)
GROUP BY year, income_band, victim_descent
