-- Every line that has a ticket, with its fare, fee and refund.
SELECT d.booking_id, d.ticket_id, t.trip_id, t.price,
       coalesce(e.extension_fees, 0) AS fee,
       coalesce(r.refund_amount, 0) AS refund,
       t.price + fee - refund AS net,
       e.extension_id IS NOT NULL AND r.refund_id IS NOT NULL AS has_both,
       d.booking_id IN (SELECT booking_id FROM bookings) AS has_booking
FROM booking_details d
JOIN tickets t ON t.ticket_id = d.ticket_id
LEFT JOIN ticket_extensions e ON e.extension_id = d.extension_id
LEFT JOIN refunds r ON r.refund_id = d.refund_id
