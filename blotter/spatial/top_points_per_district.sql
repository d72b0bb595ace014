SELECT district_no, year, lat, lon, count(*) AS incidents_total,
       (rank() OVER (PARTITION BY district_no, year ORDER BY count(*) DESC))::INT AS ranking
FROM $incidents
WHERE is_located AND year IS NOT NULL
GROUP BY district_no, year, lat, lon
QUALIFY ranking <= 3
