WITH links AS (
    SELECT snapshot_no, primary_key, object ->> 'user_id' AS user_id, object ->> 'role_id' AS role_id
    FROM judged_objects
    WHERE table_name = 'user_roles' AND snapshot_no IN (1, 3) AND verdict = 'accepted'
)
SELECT arg_min(user_id, snapshot_no) AS user_id, arg_min(role_id, snapshot_no) AS role_id,
       CASE WHEN min(snapshot_no) = 3 THEN 'INSERT'
            WHEN max(snapshot_no) = 1
                AND 'user_roles' IN (SELECT table_name FROM readable_tables r WHERE r.snapshot_no = 3) THEN 'DELETE'
            ELSE 'NONE' END AS action
FROM links
GROUP BY primary_key
