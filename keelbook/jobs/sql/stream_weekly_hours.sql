SELECT project_id, year, month, week, count(*) AS logs, count(*) - count(period_id) AS unreported_logs,
       sum(minutes) / 60 AS total_hours, sum(miles) AS miles
FROM dated_logs
GROUP BY ALL
