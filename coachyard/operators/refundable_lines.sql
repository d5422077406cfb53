-- The lines that cancelling their trip would refund.
SELECT trip_id, booking_id, ticket_id,
       price::DECIMAL(10,2) AS refund_amount, payment_method AS refund_method
FROM $active_passengers JOIN bookings USING (booking_id) JOIN payments USING (payment_id)
WHERE extension_id IS NULL
