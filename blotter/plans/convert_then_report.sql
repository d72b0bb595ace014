SELECT 'busiest_months' AS report, year AS section, month AS label, crime_total AS counted_total,
       ranking, NULL::DOUBLE AS average_distance
FROM $busiest_months_csv
UNION ALL
SELECT 'day_parts', NULL, day_part, incidents_total, NULL, NULL FROM $day_parts_from_lines
UNION ALL
SELECT 'descent_by_income', income_group, victim_descent, total_victims, NULL, NULL
FROM $descent_by_income_from_lines
UNION ALL
SELECT 'station_distance', NULL, division, incidents_total, NULL, average_distance
FROM $station_distance_from_lines
