SELECT row_number() OVER (ORDER BY occurred_on NULLS FIRST, time_occ NULLS FIRST, report_no)
           AS row_no,
       occurred_on, time_occ, report_no
FROM $incidents
