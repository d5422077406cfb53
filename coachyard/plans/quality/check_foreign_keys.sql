-- Rows that point to a key which no stored or staged row has.
WITH cells AS $staged_cells, pointers AS (
    SELECT table_name, column_name, 'staged' AS origin, row_id::VARCHAR AS row_key,
           try_cast(typed AS BIGINT) AS missing_id, parent_table
    FROM cells WHERE parent_table IS NOT NULL
    UNION ALL SELECT 'buses', 'company_id', 'stored', bus_id, company_id, 'companies' FROM buses
    UNION ALL SELECT 'trips', 'bus_id', 'stored', trip_id, bus_id, 'buses' FROM trips
    UNION ALL SELECT 'tickets', 'trip_id', 'stored', ticket_id, trip_id, 'trips' FROM tickets
    UNION ALL SELECT 'bookings', 'member_id', 'stored', booking_id, member_id, 'members'
              FROM bookings
    UNION ALL SELECT 'bookings', 'payment_id', 'stored', booking_id, payment_id, 'payments'
              FROM bookings
    UNION ALL SELECT 'booking_details',
                     unnest(['booking_id', 'ticket_id', 'extension_id', 'refund_id']),
                     'stored', booking_id || '|' || ticket_id,
                     unnest([booking_id, ticket_id, extension_id, refund_id]),
                     unnest(['bookings', 'tickets', 'ticket_extensions', 'refunds'])
              FROM booking_details
), known AS (
    SELECT * FROM $stored_keys UNION ALL SELECT table_name, typed FROM cells WHERE is_key
)
SELECT p.* EXCLUDE (parent_table)
FROM pointers p
ANTI JOIN known k ON k.table_name = p.parent_table AND k.row_key = p.missing_id::VARCHAR
WHERE missing_id IS NOT NULL
