-- The keys of the finished trips before 2024, and of all that only they use.
WITH old_trips AS (
    SELECT trip_id FROM trips
    WHERE upper(trip_status) IN ('END', 'CANCELLED') AND trip_date_time < TIMESTAMP '2024-01-01'
), old_tickets AS (
    SELECT ticket_id FROM tickets JOIN old_trips USING (trip_id)
), lines AS (
    SELECT *, ticket_id IN (SELECT ticket_id FROM old_tickets) AS moves FROM booking_details
), old_bookings AS (
    SELECT booking_id FROM bookings JOIN lines USING (booking_id)
    GROUP BY booking_id HAVING bool_and(moves)
)
SELECT 'trips' AS table_name, trip_id::VARCHAR AS row_key FROM old_trips
UNION ALL SELECT 'tickets', ticket_id::VARCHAR FROM old_tickets
UNION ALL SELECT 'booking_details', booking_id || '|' || ticket_id FROM lines WHERE moves
UNION ALL SELECT 'bookings', booking_id::VARCHAR FROM old_bookings
UNION ALL SELECT 'ticket_extensions', extension_id::VARCHAR
          FROM ticket_extensions JOIN lines USING (extension_id)
          GROUP BY extension_id HAVING bool_and(moves)
UNION ALL SELECT 'refunds', refund_id::VARCHAR FROM refunds JOIN lines USING (refund_id)
          GROUP BY refund_id HAVING bool_and(moves)
UNION ALL SELECT 'payments', payment_id::VARCHAR FROM payments JOIN bookings USING (payment_id)
          GROUP BY payment_id HAVING bool_and(booking_id IN (SELECT booking_id FROM old_bookings))
