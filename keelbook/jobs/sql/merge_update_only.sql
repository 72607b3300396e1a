SELECT s.*, if(s IS DISTINCT FROM t, 'UPDATE', 'NONE') AS action
FROM offered_cars s JOIN cars t ON s.car_id = t.car_id
UNION ALL
SELECT *, 'NONE' FROM cars ANTI JOIN offered_cars USING (car_id)
