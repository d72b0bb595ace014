WITH pairs AS (
    SELECT year, division, lat, lon, y, x,
           CASE WHEN is_firearm THEN 'firearm' WHEN weapon_used_cd IS NULL THEN 'none'
                ELSE 'other' END AS weapon_kind
    FROM $incidents JOIN $sites ON area = prec
    WHERE is_located AND year IS NOT NULL
)
SELECT year, division, weapon_kind, count(*) AS incidents_total, avg(km) AS mean_km,
       list(km ORDER BY km)[(count(*) + 1) // 2] AS median_km,
       list(km ORDER BY km)[(9 * count(*) + 9) // 10] AS p90_km,
       max(km) AS max_km
FROM $measured(pairs)
GROUP BY ALL
