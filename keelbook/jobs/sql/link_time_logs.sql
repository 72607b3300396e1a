WITH linked AS (
    SELECT time_log_id, l.project_id, l.period_id IS NOT NULL AS kept,
           coalesce(l.period_id, min(p.period_id)) AS period_id
    FROM dated_logs l
    LEFT JOIN registered_periods p
        ON p.project_id = l.project_id AND period_year = year AND period_month = month AND period_week = calendar_week
    GROUP BY time_log_id, l.project_id, l.period_id
)
SELECT time_log_id, linked.project_id,
       CASE WHEN kept THEN 'kept' WHEN is_new THEN 'new' WHEN NOT is_new THEN 'existing'
            ELSE 'unlinked' END AS link_status,
       period_id, period_year, period_month, period_week, first_of_week
FROM linked LEFT JOIN registered_periods USING (period_id)
