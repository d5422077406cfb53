-- All booking lines after the cancellations.
SELECT booking_id, ticket_id, passenger_name, passenger_ic,
       if(r.refund_id IS NULL, status, 'Refunded') AS status, extension_id,
       coalesce(r.refund_id, d.refund_id) AS refund_id, r.refund_id IS NOT NULL AS newly_refunded
FROM booking_details d LEFT JOIN $cancellation_refunds r USING (booking_id, ticket_id)
