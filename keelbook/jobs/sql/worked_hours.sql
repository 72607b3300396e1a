SELECT time_log_id, coalesce(clock[4], 0) - clock[1] AS shift_minutes,
       coalesce(clock[3], 0) - coalesce(clock[2], 0) AS break_minutes, minutes / 60 AS hours,
       CASE WHEN clock[1] IS NULL THEN 'no_start'
            WHEN clock[4] IS NULL THEN 'open_shift'
            WHEN clock[4] < clock[1] THEN 'overnight'
            WHEN list_count(clock[2:3]) = 1 THEN 'half_break'
            WHEN break_minutes NOT BETWEEN 0 AND shift_minutes THEN 'bad_break'
       END AS issue
FROM dated_logs
