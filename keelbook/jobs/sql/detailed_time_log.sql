SELECT time_log_id, invoice_id, project_id, car_id, year, month, calendar_week AS week, dow,
       dayname(work_date) AS day_of_week, work_date, start_time, start_break, end_break, end_time, note, miles,
       minutes / 60 AS hours
FROM dated_logs
