-- Every object's value for every declared column, with the rule that it breaks, if any.
SELECT *,
       CASE WHEN text IS NULL THEN if(required, 'not_null', NULL)
            WHEN kind IN ('ARRAY', 'OBJECT') THEN 'type'
            WHEN type = 'text' THEN if(length(text) > max_length, 'length', NULL)
            WHEN type LIKE 'decimal%' AND is_number THEN if(CASE type
                WHEN 'decimal(4,4)' THEN try_cast(text AS DECIMAL(4,4)) IS NULL
                WHEN 'decimal(7,4)' THEN try_cast(text AS DECIMAL(7,4)) IS NULL
                WHEN 'decimal(12,2)' THEN try_cast(text AS DECIMAL(12,2)) IS NULL
                WHEN 'decimal(14,4)' THEN try_cast(text AS DECIMAL(14,4)) IS NULL
                WHEN 'decimal(18,8)' THEN try_cast(text AS DECIMAL(18,8)) IS NULL
            END, 'precision', NULL)
            ELSE if(CASE type
                WHEN 'int' THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS INT) IS NOT NULL
                WHEN 'bigint' THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
                WHEN 'double' THEN is_number AND isfinite(try_cast(text AS DOUBLE))
                WHEN 'boolean' THEN kind = 'BOOLEAN'
                WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
                WHEN 'timestamp' THEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                    AND try_cast(text AS TIMESTAMP) IS NOT NULL
                WHEN 'binary' THEN kind = 'VARCHAR' AND try(from_base64(text)) IS NOT NULL
            END, NULL, 'type')
       END AS rule
FROM (
    SELECT * EXCLUDE (object), json_extract_string(object, '$.' || column_name) AS text,
           json_type(object, '$.' || column_name) AS kind,
           regexp_full_match(text, '-?\d+(\.\d+)?([eE][+-]?\d+)?') AS is_number,
           if(type = 'text', lower(rtrim(text, ' ')), try_cast(text AS BIGINT)::VARCHAR) AS key_text
    FROM file_objects JOIN declared_columns USING (table_name)
)
