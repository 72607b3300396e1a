WITH renamed AS (
    SELECT project_id, s.project_name AS new_name
    FROM offered_projects s JOIN projects t USING (project_id)
    WHERE lower(rtrim(s.project_name, ' ')) <> lower(rtrim(t.project_name, ' '))
)
SELECT projects.* REPLACE (coalesce(new_name, project_name) AS project_name),
       if(new_name IS NULL, 'NONE', 'UPDATE') AS action
FROM projects LEFT JOIN renamed USING (project_id)
WHERE project_id IN (SELECT project_id FROM offered_projects)
   OR 'projects' NOT IN (SELECT table_name FROM readable_tables WHERE snapshot_no = 3)
UNION ALL
SELECT *, 'INSERT' FROM offered_projects ANTI JOIN projects USING (project_id)
