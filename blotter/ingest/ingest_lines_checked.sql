SELECT file_name,
       CASE WHEN is_header THEN 'header'
            WHEN is_blank THEN 'blank'
            WHEN has_odd_quotes THEN 'bad_quotes'
            WHEN len(f) <> 28 THEN 'bad_width'
            WHEN report_no IS NULL
              OR list_count(list_select(f, [4, 5, 7, 8, 9, 12, 15, 17, 21, 22, 23, 24, 27, 28]))
                 > list_count([time_occ, area, district_no, severity, offence_cd, vict_age,
                               premis_cd, weapon_used_cd, offence_cd_1, offence_cd_2, offence_cd_3,
                               offence_cd_4, lat, lon])
                THEN 'bad_number'
            WHEN occurred_on IS NULL THEN 'bad_date'
            ELSE 'accepted' END AS verdict,
       count(*) AS lines_total,
       min(line_no) AS first_line_no
FROM $described($typed_lines)
GROUP BY ALL
