SELECT time_log_id, project_id, work_date, week, first_of_week,
       if(project_id = 1 AND dow = 7, calendar_week + 1, calendar_week) AS aligned_week,
       if(project_id = 1 AND dow = 7, work_date, first_of_week) AS aligned_first_of_week
FROM dated_logs
