SELECT time_log_id, project_id, work_date,
       dense_rank() OVER (PARTITION BY project_id ORDER BY work_date)::INT AS work_day_no
FROM time_logs
