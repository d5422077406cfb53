-- Staged values that don't fit their column.
SELECT row_id, table_name, column_name, problem, length(entry)::INT AS text_length
FROM $staged_cells WHERE problem IS NOT NULL
