SELECT 'parquet' AS source, * FROM $busiest_months
UNION ALL
SELECT 'csv', * FROM $busiest_months_csv
