SELECT invoice_id, string_agg(note, '; ' ORDER BY work_date, time_log_id) AS work_notes, count(note) AS note_count
FROM time_logs
WHERE invoice_id IS NOT NULL
GROUP BY ALL
