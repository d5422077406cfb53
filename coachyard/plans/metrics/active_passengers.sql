-- Booked or transferred lines without a refund, with their ticket.
SELECT trip_id, booking_id, ticket_id, passenger_ic, price, extension_id
FROM booking_details JOIN tickets USING (ticket_id)
WHERE refund_id IS NULL AND upper(status) IN ('BOOKED', 'TRANSFERRED')
