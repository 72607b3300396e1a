-- Every object as bad, incomplete, superseded or accepted, with its keys.
SELECT *,
       CASE WHEN bad THEN 'bad'
            WHEN incomplete THEN 'incomplete'
            WHEN row_number() OVER (PARTITION BY snapshot_no, table_name, primary_key, bad OR incomplete
                                    ORDER BY file_path DESC, position DESC) > 1 THEN 'superseded'
            ELSE 'accepted'
       END AS verdict
FROM file_objects
JOIN (
    SELECT file_path, position,
           count(*) FILTER (rule IN ('type', 'precision')) > 0 AS bad,
           count(*) FILTER (rule = 'not_null') > 0 AS incomplete,
           count(*) FILTER (rule = 'length') > 0 AS too_long,
           list(key_text ORDER BY column_no) FILTER (key = 'primary') AS primary_key,
           list(key_text ORDER BY column_no) FILTER (key = 'unique') AS unique_key
    FROM object_cells
    GROUP BY ALL
) USING (file_path, position)
