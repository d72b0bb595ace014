WITH entries AS (
    SELECT report_no, lat, lon, offence_cd, vict_age, vict_sex, vict_descent,
           epoch(occurred_on) / 60 + time_occ // 100 * 60 + time_occ % 100 AS moment
    FROM $incidents
    WHERE is_located AND is_timed
)
SELECT a.report_no, min(b.report_no) AS first_report_no,
       count(DISTINCT b.report_no) AS matches_total
FROM entries AS a JOIN entries AS b USING (lat, lon, offence_cd)
WHERE a.vict_age IS NOT DISTINCT FROM b.vict_age
  AND a.vict_sex IS NOT DISTINCT FROM b.vict_sex
  AND a.vict_descent IS NOT DISTINCT FROM b.vict_descent
  AND abs(a.moment - b.moment) <= 30
  AND b.report_no < a.report_no
GROUP BY ALL
