-- Per table and key, the sound staged row that arrived first.
SELECT * FROM $staged_records
WHERE outcome = 'SOUND'
QUALIFY row_id = min(row_id) OVER (PARTITION BY table_name, row_key)
