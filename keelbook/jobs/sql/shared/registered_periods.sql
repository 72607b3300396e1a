-- The period table once the periods of unreported logs are added.
SELECT * EXCLUDE (rendering), (rendering IS NOT NULL)::INT AS has_rendering, false AS is_new
FROM reported_periods
UNION ALL
SELECT (SELECT coalesce(max(period_id), 0) FROM reported_periods)
           + row_number() OVER (ORDER BY project_id, period_year, period_month, period_week),
       project_id, period_year, period_month, period_week, first_of_week, 0, true
FROM (
    SELECT project_id, year AS period_year, month AS period_month, calendar_week AS period_week
    FROM dated_logs
    WHERE period_id IS NULL
    EXCEPT
    SELECT project_id, period_year, period_month, period_week FROM reported_periods
)
JOIN (
    SELECT project_id, year AS period_year, month AS period_month, week AS period_week,
           min(first_of_week) AS first_of_week
    FROM dated_logs
    GROUP BY ALL
) USING (project_id, period_year, period_month, period_week)
