WITH counts(report, counted) AS (
    SELECT 'busiest_months', crime_total FROM $busiest_months
    UNION ALL SELECT 'day_parts', incidents_total FROM $day_parts
    UNION ALL SELECT 'descent_by_income', total_victims FROM $descent_by_income
    UNION ALL SELECT 'station_distance', incidents_total FROM $station_distance
), reports(report) AS (
    VALUES ('busiest_months'), ('day_parts'), ('descent_by_income'), ('station_distance')
)
SELECT report, count(counted) AS result_rows, coalesce(sum(counted), 0)::BIGINT AS counted_total
FROM reports LEFT JOIN counts USING (report)
GROUP BY ALL
