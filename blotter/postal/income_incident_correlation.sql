WITH zips AS (
    SELECT year, zip_code, median_income AS income, count(*) AS total
    FROM $incidents JOIN $point_zips USING (lat, lon) JOIN $incomes USING (zip_code)
    WHERE year IS NOT NULL AND median_income IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY income) AS income_place,
           row_number() OVER (PARTITION BY year ORDER BY total) AS total_place
    FROM zips
), ranked AS (
    SELECT *, avg(income_place) OVER (PARTITION BY year, income) AS income_rank,
           avg(total_place) OVER (PARTITION BY year, total) AS total_rank
    FROM placed
)
SELECT year, count(*) AS zips_total,
       CASE WHEN count(DISTINCT income) > 1 AND count(DISTINCT total) > 1
            THEN corr(income, total) END AS pearson,
       CASE WHEN count(DISTINCT income) > 1 AND count(DISTINCT total) > 1
            THEN corr(income_rank, total_rank) END AS spearman,
       CASE WHEN count(DISTINCT income) > 1 THEN regr_slope(total, income) * 10000 END AS slope
FROM ranked
GROUP BY ALL
