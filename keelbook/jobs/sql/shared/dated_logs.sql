-- Time logs with their minutes and their place in the calendar.
SELECT *,
       coalesce(clock[4], 0) - clock[1] - (coalesce(clock[3], 0) - coalesce(clock[2], 0)) AS minutes,
       year(work_date)::INT AS year,
       month(work_date)::INT AS month,
       (calendar_week - (project_id = 1 AND dow = 7)::INT)::INT AS week,
       work_date - dow + (project_id <> 1)::INT AS first_of_week
FROM (
    SELECT *,
           [CASE WHEN regexp_full_match(t, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
                 THEN t[1:2]::INT * 60 + t[4:5]::INT END
            FOR t IN [start_time, start_break, end_break, end_time]] AS clock,
           (dayofweek(work_date) + 1)::INT AS dow,
           strftime(work_date, '%U')::INT + (dayofweek(date_trunc('year', work_date)) <> 0)::INT AS calendar_week
    FROM time_logs
)
