WITH incidents_2010s AS (SELECT $columns FROM $records)
SELECT * FROM $descent_by_income
