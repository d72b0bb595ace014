WITH days AS (
    SELECT area, occurred_on, count(*) AS incidents_total
    FROM $incidents
    WHERE area IS NOT NULL AND occurred_on IS NOT NULL
    GROUP BY ALL
), baselines AS (
    SELECT judged.area, judged.occurred_on, judged.incidents_total,
           coalesce(earlier.incidents_total, 0) AS earlier_total
    FROM (SELECT *, unnest(range(1, 29))::INT AS back FROM days) AS judged
    LEFT JOIN days AS earlier
      ON earlier.area = judged.area AND earlier.occurred_on = judged.occurred_on - back
    WHERE judged.occurred_on - 28 >= (SELECT min(occurred_on) FROM days)
)
SELECT area, occurred_on, incidents_total, avg(earlier_total) AS baseline_mean,
       stddev_pop(earlier_total) AS baseline_sd
FROM baselines
GROUP BY area, occurred_on, incidents_total
HAVING incidents_total >= 3 AND incidents_total > baseline_mean
   AND sum(incidents_total - earlier_total) * sum(incidents_total - earlier_total)
       > 9 * (28 * sum(earlier_total * earlier_total) - sum(earlier_total) * sum(earlier_total))
