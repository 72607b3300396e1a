SELECT s.*, if(s IS DISTINCT FROM t, 'UPDATE', 'NONE') AS action
FROM offered_projects s JOIN projects t ON s.project_id = t.project_id
UNION ALL
SELECT *, 'NONE' FROM projects
WHERE 'projects' NOT IN (SELECT table_name FROM readable_tables WHERE snapshot_no = 3)
