WITH pairs AS (
    SELECT report_no, lat, lon, fid, y, x
    FROM $periods JOIN stations ON area = prec
    WHERE lat <> 0 OR lon <> 0
)
SELECT report_no, lat, lon, fid, km AS distance_km FROM $measured(pairs)
