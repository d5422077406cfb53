-- The primary key of every stored row, as text.
SELECT 'companies' AS table_name, company_id::VARCHAR AS row_key FROM companies
UNION ALL SELECT 'buses', bus_id::VARCHAR FROM buses
UNION ALL SELECT 'trips', trip_id::VARCHAR FROM trips
UNION ALL SELECT 'tickets', ticket_id::VARCHAR FROM tickets
UNION ALL SELECT 'booking_details', booking_id || '|' || ticket_id FROM booking_details
UNION ALL SELECT 'bookings', booking_id::VARCHAR FROM bookings
UNION ALL SELECT 'payments', payment_id::VARCHAR FROM payments
UNION ALL SELECT 'ticket_extensions', extension_id::VARCHAR FROM ticket_extensions
UNION ALL SELECT 'refunds', refund_id::VARCHAR FROM refunds
