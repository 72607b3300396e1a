SELECT coalesce(s.car_id, t.car_id) AS car_id,
       CASE WHEN t.car_id IS NULL THEN 'INSERT' WHEN s.car_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS action,
       COLUMNS(s.* EXCLUDE (car_id)) AS 'new_\0', COLUMNS(t.* EXCLUDE (car_id)) AS 'old_\0'
FROM offered_cars s FULL JOIN cars t ON s.car_id = t.car_id
WHERE s IS DISTINCT FROM t AND 'cars' IN (SELECT table_name FROM readable_tables WHERE snapshot_no = 3)
