-- The refunds that the cancellations owe.
SELECT (SELECT greatest(10554, max(refund_id)) FROM refunds)
           + row_number() OVER (ORDER BY request_id, booking_id, ticket_id) AS refund_id,
       request_id, trip_id, booking_id, ticket_id,
       TIMESTAMP '2026-02-01 09:30:00' AS refund_date_time, refund_amount, refund_method
FROM (SELECT trip_id, min(request_id) AS request_id
      FROM trip_requests WHERE request_kind = 'CANCEL' GROUP BY trip_id)
JOIN trips USING (trip_id)
JOIN buses USING (bus_id)
JOIN $refundable_lines USING (trip_id)
WHERE upper(trip_status) NOT IN ('CANCELLED', 'END')
