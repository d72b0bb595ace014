SELECT * FROM $busiest_months
