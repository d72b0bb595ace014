WITH keyed AS (
    SELECT *, abs(lon) <= 90 AND abs(lat) <= 180 AND (lat <> 0 OR lon <> 0) AS is_swapped,
           nullif(translate(trim(regexp_replace(address, ' +', ' ', 'g'), ' '),
                            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
               AS address_key
    FROM $incidents
), majorities AS (
    SELECT district_no, address_key, lat AS usual_lat, lon AS usual_lon
    FROM keyed
    WHERE is_located
    GROUP BY district_no, address_key, lat, lon
    QUALIFY count(*) / sum(count(*)) OVER (PARTITION BY district_no, address_key) > 0.5
)
SELECT report_no, lat, lon,
       CASE WHEN is_swapped THEN 'swapped' WHEN usual_lat IS NULL THEN 'none'
            ELSE 'address' END AS basis,
       CASE WHEN is_swapped THEN lon ELSE usual_lat END AS new_lat,
       CASE WHEN is_swapped THEN lat ELSE usual_lon END AS new_lon
FROM keyed LEFT JOIN majorities USING (district_no, address_key)
WHERE NOT is_located
