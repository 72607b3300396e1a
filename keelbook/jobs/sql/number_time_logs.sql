SELECT time_log_id, project_id, work_date, row_number() OVER (ORDER BY work_date, time_log_id) AS journal_no
FROM time_logs
