SELECT * FROM $busiest_months_of($incidents)
