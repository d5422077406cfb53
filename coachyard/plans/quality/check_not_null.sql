-- Required values that staged rows lack.
SELECT row_id, table_name, column_name,
       CASE WHEN NOT is_given THEN 'OMITTED' WHEN raw IS NULL THEN 'EXPLICIT_NULL'
            ELSE 'EMPTY' END AS cause
FROM $staged_cells WHERE required AND entry IS NULL
