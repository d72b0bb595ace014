WITH periods AS (
    SELECT status_cd, make_timestamp(epoch_us(valid_from))::DATE AS first_day,
           make_timestamp(epoch_us(valid_to))::DATE AS end_day
    FROM $report_status_history
    WHERE NOT is_deleted
), calendar AS (
    SELECT status_cd,
           last_day(unnest((SELECT generate_series(date_trunc('month', min(first_day)),
                                                   max(greatest(first_day, end_day)),
                                                   INTERVAL 1 MONTH)
                            FROM periods))) AS month_end
    FROM (SELECT DISTINCT status_cd FROM periods)
)
SELECT month_end, calendar.status_cd, count(first_day) AS reports_total
FROM calendar
LEFT JOIN periods
  ON periods.status_cd IS NOT DISTINCT FROM calendar.status_cd
 AND first_day <= month_end AND month_end < coalesce(end_day, DATE '9999-12-31')
GROUP BY ALL
