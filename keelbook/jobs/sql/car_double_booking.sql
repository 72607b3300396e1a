WITH shifts AS (
    SELECT time_log_id, car_id, project_id, work_date + to_minutes(clock[1]) AS starts,
           work_date + (clock[4] < clock[1])::INT + to_minutes(clock[4]) AS ends
    FROM dated_logs
    WHERE starts < ends
)
SELECT a.time_log_id AS first_log_id, b.time_log_id AS second_log_id, a.car_id,
       date_diff('minute', greatest(a.starts, b.starts), least(a.ends, b.ends))::INT AS overlap_minutes,
       a.project_id = b.project_id AS same_project
FROM shifts a
JOIN shifts b ON a.car_id = b.car_id AND a.time_log_id < b.time_log_id AND a.starts < b.ends AND b.starts < a.ends
