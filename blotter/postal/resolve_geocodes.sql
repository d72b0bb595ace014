SELECT lat, lon, min(zip_code) AS zip_code, count(*) AS source_rows,
       count(DISTINCT zip_code) AS zip_choices
FROM $geocode_rows
GROUP BY lat, lon
