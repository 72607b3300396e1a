SELECT time_log_id, project_id, year, month, week, minutes / 60 AS hours,
       sum(miles) OVER same_week AS week_miles, sum(minutes) OVER same_week / 60 AS week_hours
FROM dated_logs
WINDOW same_week AS (PARTITION BY project_id, year, month, week)
