-- Every declared rule, tested on each value of the nine stored tables.
WITH stored AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM (
        SELECT 'companies' AS table_name, to_json(t) AS body FROM companies t
        UNION ALL SELECT 'buses', to_json(t) FROM buses t
        UNION ALL SELECT 'trips', to_json(t) FROM trips t
        UNION ALL SELECT 'tickets', to_json(t) FROM tickets t
        UNION ALL SELECT 'booking_details', to_json(t) FROM booking_details t
        UNION ALL SELECT 'bookings', to_json(t) FROM bookings t
        UNION ALL SELECT 'payments', to_json(t) FROM payments t
        UNION ALL SELECT 'ticket_extensions', to_json(t) FROM ticket_extensions t
        UNION ALL SELECT 'refunds', to_json(t) FROM refunds t
    )
), cells AS (
    SELECT row_no, c.*, body ->> column_name AS entry
    FROM stored JOIN $declared_columns c USING (table_name)
), keyed AS (
    SELECT row_no, table_name, string_agg(entry, '|' ORDER BY place) AS row_key
    FROM cells WHERE is_key GROUP BY ALL
), faults AS (
    SELECT row_no, 'NULL_VALUE ' || column_name AS rule
    FROM cells WHERE required AND coalesce(entry, '') = ''
    UNION ALL
    SELECT row_no, 'MISFIT ' || column_name
    FROM cells WHERE length(if(kind = 'int', ltrim(entry, '-'), entry)) > size AND kind != 'dec'
    UNION ALL
    SELECT row_no, 'NEGATIVE ' || column_name FROM cells WHERE non_negative AND entry LIKE '-%'
    UNION ALL
    SELECT row_no, 'CHECK_FAILED'
    FROM stored WHERE (body ->> 'extend_from')::TIMESTAMP > (body ->> 'extend_to')::TIMESTAMP
    UNION ALL
    SELECT row_no, 'NO_PARENT ' || column_name
    FROM cells ANTI JOIN $stored_keys k ON k.table_name = parent_table AND k.row_key = entry
    WHERE parent_table != 'members' AND entry IS NOT NULL
)
SELECT table_name, rule, row_key FROM faults JOIN keyed USING (row_no)
UNION ALL
SELECT table_name, 'DUPLICATE_KEY', row_key FROM keyed GROUP BY ALL HAVING count(*) > 1
