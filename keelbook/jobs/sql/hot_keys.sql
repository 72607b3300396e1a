SELECT table_name, key_value, count(*) AS estimated_rows
FROM (
    SELECT 'time_logs' AS table_name, project_id::VARCHAR AS key_value FROM time_logs
    UNION ALL SELECT 'loan_transactions', customer_id::VARCHAR FROM loan_transactions
    UNION ALL SELECT 'fill_ups', lower(rtrim(station, ' ')) FROM fill_ups
)
GROUP BY table_name, key_value
QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY table_name)
