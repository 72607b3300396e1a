-- The fill-ups once the inbox has replaced or added to them, with the action on each.
WITH offered AS (
    SELECT (object ->> 'fill_up_id')::BIGINT AS fill_up_id, (object ->> 'car_id')::BIGINT AS car_id,
           (object ->> 'filled_at')::TIMESTAMP AS filled_at,
           (object ->> 'cost_per_gallon')::DECIMAL(14,4) AS cost_per_gallon,
           (object ->> 'gallons')::DECIMAL(14,4) AS gallons, (object ->> 'octane')::INT AS octane,
           (object ->> 'tank_miles')::DECIMAL(14,4) AS tank_miles,
           (object ->> 'total_miles')::DECIMAL(14,4) AS total_miles,
           object ->> 'station' AS station, object ->> 'notes' AS notes
    FROM judged_objects
    WHERE table_name = 'fill_ups' AND snapshot_no = 0 AND verdict = 'accepted'
)
SELECT s.*,
       CASE WHEN t.fill_up_id IS NULL THEN 'INSERT' WHEN s IS DISTINCT FROM t THEN 'UPDATE' ELSE 'NONE' END AS action
FROM offered s LEFT JOIN fill_ups t ON s.fill_up_id = t.fill_up_id
UNION ALL
SELECT *, 'NONE' FROM fill_ups ANTI JOIN offered USING (fill_up_id)
