SELECT file_name, line_no, $columns
FROM $typed_lines
WHERE NOT has_odd_quotes AND len(f) = 28 AND report_no IS NOT NULL
