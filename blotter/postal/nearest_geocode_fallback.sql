WITH known AS (
    SELECT lat AS y, lon AS x, zip_code FROM $point_zips
    WHERE zip_code IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
), missing AS (
    SELECT lat, lon, count(*) AS incidents_total
    FROM $incidents ANTI JOIN known ON lat = y AND lon = x
    WHERE is_located
    GROUP BY ALL
), pairs AS (
    SELECT * FROM missing JOIN known ON y BETWEEN lat - 0.003 AND lat + 0.003
), nearest AS (
    SELECT lat, lon, min(zip_code) AS zip_code, min(km) AS distance_km
    FROM (SELECT * FROM $measured(pairs) QUALIFY km <= min(km) OVER (PARTITION BY lat, lon) + 1e-6)
    GROUP BY lat, lon
    HAVING distance_km <= 0.3
)
SELECT * FROM missing LEFT JOIN nearest USING (lat, lon)
