WITH dated AS (
    SELECT area, date_trunc('month', occurred_on)::DATE AS month_start,
           date_trunc('month', greatest(occurred_on, reported_on))::DATE AS reported_in
    FROM $incidents
    WHERE occurred_on IS NOT NULL
), report_months AS (
    SELECT reported_in, count(*) AS reports,
           date_diff('month', lag(reported_in) OVER (ORDER BY reported_in), reported_in) AS gap
    FROM dated
    GROUP BY reported_in
), extract_end AS (
    SELECT max(reported_in) AS last_month
    FROM (SELECT *, count(*) FILTER (gap > 3) OVER (ORDER BY reported_in) AS run FROM report_months)
    GROUP BY run
    ORDER BY sum(reports) DESC, last_month DESC
    LIMIT 1
), triangle AS (
    SELECT area, month_start, date_diff('month', month_start, reported_in) AS lateness,
           date_diff('month', month_start, (FROM extract_end)) AS age
    FROM dated
), factors AS (
    SELECT step, count(*) / count(*) FILTER (lateness < step) AS factor
    FROM triangle
    JOIN (SELECT DISTINCT lateness AS step FROM triangle) ON step BETWEEN lateness AND age
    GROUP BY ALL
    HAVING count(*) FILTER (lateness < step) >= 20
), months AS (
    SELECT area, month_start, age, count(*) AS reported_total,
           count(*) FILTER (lateness <= age) AS in_time_total
    FROM triangle
    GROUP BY ALL
), expected AS (
    SELECT area, month_start, reported_total,
           greatest(in_time_total * coalesce(product(factor), 1), reported_total) AS expected_total
    FROM months LEFT JOIN factors ON step > age
    GROUP BY area, month_start, reported_total, in_time_total
)
SELECT area, month_start, reported_total, reported_total / expected_total AS completeness,
       expected_total
FROM expected
