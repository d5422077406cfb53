-- Extensions that end before they start.
SELECT * FROM (
    SELECT 'stored' AS origin, extension_id::VARCHAR AS row_key, extend_from, extend_to
    FROM ticket_extensions
    UNION ALL
    SELECT 'staged', row_id::VARCHAR, v['extend_from']::TIMESTAMP, v['extend_to']::TIMESTAMP
    FROM $staged_records WHERE table_name = 'ticket_extensions'
)
WHERE extend_from > extend_to
