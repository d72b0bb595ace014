SELECT report_no, lat, lon, zip_code, median_income, $descent AS victim_descent, day_part,
       is_firearm
FROM $incidents
LEFT JOIN $point_zips USING (lat, lon)
LEFT JOIN $incomes USING (zip_code)
