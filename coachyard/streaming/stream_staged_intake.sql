-- Staged rows counted by table and outcome.
SELECT if(table_name IN (SELECT table_name FROM $declared_columns), table_name, 'unknown')
           AS target_table,
       outcome, count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM $staged_records
GROUP BY 1, 2
