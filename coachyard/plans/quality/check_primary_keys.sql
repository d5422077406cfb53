-- Keys held by more than one stored or staged row.
SELECT table_name, row_key, count(*) - count(row_id) AS stored_count,
       count(row_id) AS staged_count, min(row_id) AS first_row_id
FROM (
    SELECT table_name, row_key, row_id FROM $staged_records WHERE row_key IS NOT NULL
    UNION ALL SELECT table_name, row_key, NULL FROM $stored_keys
)
GROUP BY table_name, row_key HAVING count(*) > 1
