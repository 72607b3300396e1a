SELECT schema_name, table_name, format('[{}].[{}].json', schema_name, table_name) AS file_name,
       if(row_count = 0, 'empty', 'written') AS status, row_count, sum(filled)::BIGINT AS value_count
FROM filled_cells
GROUP BY ALL
