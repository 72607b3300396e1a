SELECT invoice_id, project_id, year, month, week, first_of_week,
       sum(sum(miles)) OVER same_week AS miles, sum(sum(minutes)) OVER same_week / 60 AS total_hours,
       sum(minutes) FILTER (dow = 7) / 60 AS saturday, sum(minutes) FILTER (dow = 1) / 60 AS sunday,
       sum(minutes) FILTER (dow = 2) / 60 AS monday, sum(minutes) FILTER (dow = 3) / 60 AS tuesday,
       sum(minutes) FILTER (dow = 4) / 60 AS wednesday, sum(minutes) FILTER (dow = 5) / 60 AS thursday,
       sum(minutes) FILTER (dow = 6) / 60 AS friday,
       row_number() OVER (ORDER BY year, month, week, project_id, first_of_week, invoice_id NULLS FIRST) AS row_order
FROM dated_logs
GROUP BY invoice_id, project_id, year, month, week, first_of_week
WINDOW same_week AS (PARTITION BY project_id, year, month, week)
