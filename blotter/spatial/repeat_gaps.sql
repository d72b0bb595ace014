WITH entries AS (
    SELECT DISTINCT lat, lon, occurred_on, report_no
    FROM $incidents
    WHERE is_located AND occurred_on IS NOT NULL
)
SELECT *, lag(report_no) OVER in_order AS previous_report_no,
       (occurred_on - lag(occurred_on) OVER in_order)::INT AS gap_days,
       count(*) OVER (PARTITION BY lat, lon ORDER BY occurred_on - DATE '2000-01-01'
                      RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING) AS recent_total
FROM entries
WINDOW in_order AS (PARTITION BY lat, lon ORDER BY occurred_on, report_no)
