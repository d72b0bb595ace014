SELECT source, report_no, year, occurred_on,
       CASE WHEN is_timed
            THEN occurred_on + to_minutes(time_occ // 100 * 60 + time_occ % 100) END AS occurred_at,
       reported_on, area,
       CASE WHEN is_located THEN lat END AS lat,
       CASE WHEN is_located THEN lon END AS lon
FROM $incidents
