SELECT $columns, count(*) OVER (PARTITION BY report_no) AS filings
FROM $periods
QUALIFY 1 = row_number() OVER (
    PARTITION BY report_no
    ORDER BY $timestamp(date_rptd) DESC, source DESC, date_rptd DESC, date_occ DESC, time_occ DESC,
             area DESC, area_name DESC, district_no DESC, severity DESC, offence_cd DESC,
             offence_desc DESC, method_codes DESC, vict_age DESC, vict_sex DESC, vict_descent DESC,
             premis_cd DESC, premis_desc DESC, weapon_used_cd DESC, weapon_desc DESC,
             status_cd DESC, status_desc DESC, offence_cd_1 DESC, offence_cd_2 DESC,
             offence_cd_3 DESC, offence_cd_4 DESC, address DESC, cross_street DESC, lat DESC,
             lon DESC)
