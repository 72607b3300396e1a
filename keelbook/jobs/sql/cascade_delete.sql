WITH accepted AS (
    SELECT snapshot_no, table_name, array_to_string(primary_key, '|') AS row_key,
           lower(rtrim(object ->> 'user_id', ' ')) AS user_key, lower(rtrim(object ->> 'role_id', ' ')) AS role_key
    FROM judged_objects
    WHERE verdict = 'accepted'
), dropped AS (
    SELECT table_name, row_key FROM accepted
    WHERE snapshot_no = 1 AND table_name IN ('users', 'roles')
      AND table_name IN (SELECT table_name FROM readable_tables WHERE snapshot_no = 3)
    EXCEPT
    SELECT table_name, row_key FROM accepted WHERE snapshot_no = 3
), children AS (
    SELECT table_name, row_key, user_key IN (SELECT row_key FROM dropped WHERE table_name = 'users') AS by_user,
           table_name = 'user_roles' AND role_key IN (SELECT row_key FROM dropped WHERE table_name = 'roles') AS by_role
    FROM accepted
    WHERE snapshot_no = 1 AND table_name IN ('user_roles', 'user_claims')
)
SELECT *, 'direct' AS cause FROM dropped
UNION ALL
SELECT table_name, row_key, CASE WHEN by_user AND by_role THEN 'both' WHEN by_user THEN 'user' ELSE 'role' END
FROM children
WHERE by_user OR by_role
