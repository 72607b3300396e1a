WITH offered AS (
    SELECT (object ->> 'period_id')::BIGINT AS period_id, (object ->> 'project_id')::BIGINT AS project_id,
           (object ->> 'period_year')::INT AS period_year, (object ->> 'period_month')::INT AS period_month,
           (object ->> 'period_week')::INT AS period_week, (object ->> 'first_of_week')::DATE AS first_of_week,
           from_base64(object ->> 'rendering') AS rendering
    FROM judged_objects
    WHERE table_name = 'reported_periods' AND snapshot_no = 3 AND verdict = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY file_path DESC, position DESC) = 1
)
SELECT * EXCLUDE (action), (rendering IS NOT NULL)::INT AS has_rendering, action
FROM (
    SELECT s.* REPLACE (coalesce(t.period_id, s.period_id) AS period_id),
           CASE WHEN t.period_id IS NULL THEN 'INSERT'
                WHEN s.first_of_week <> t.first_of_week OR s.rendering IS DISTINCT FROM t.rendering THEN 'UPDATE'
                ELSE 'NONE' END AS action
    FROM offered s LEFT JOIN reported_periods t USING (project_id, period_year, period_month, period_week)
    UNION ALL
    SELECT *, 'NONE' FROM reported_periods
    WHERE 'reported_periods' NOT IN (SELECT table_name FROM readable_tables WHERE snapshot_no = 3)
)
