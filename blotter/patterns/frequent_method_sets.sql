WITH RECURSIVE baskets AS (
    SELECT list_sort(list_distinct(regexp_extract_all(method_codes, '[^ ]+'))) AS codes,
           count(*) AS copies, count(*) FILTER (is_firearm) AS with_firearm
    FROM $incidents
    WHERE len(codes) > 0
    GROUP BY ALL
), subsets AS (
    SELECT *, NULL::VARCHAR AS code_set, '' AS last_code, 0 AS set_size FROM baskets
    UNION ALL
    SELECT codes, copies, with_firearm, concat_ws(' ', code_set, code), code, set_size + 1
    FROM (SELECT *, unnest(codes) AS code FROM subsets WHERE set_size < 4)
    WHERE code > last_code
)
SELECT code_set, set_size, sum(copies)::BIGINT AS incidents_total,
       sum(with_firearm)::BIGINT AS firearm_total
FROM subsets
WHERE set_size > 0
GROUP BY ALL
HAVING 200 * incidents_total >= (SELECT sum(copies) FROM baskets)
