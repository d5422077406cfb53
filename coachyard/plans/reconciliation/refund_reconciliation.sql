-- Refunds that don't match their lines and payments.
SELECT refund_id,
       CASE WHEN refund_amount IS NULL THEN 'NO_REFUND' WHEN line_count = 0 THEN 'NO_LINE'
            WHEN refund_amount > fare_total THEN 'OVER_FARE' WHEN unmarked THEN 'NOT_MARKED'
            WHEN other_method THEN 'OTHER_METHOD' END AS problem,
       line_count, refund_amount, fare_total
FROM (
    SELECT refund_id, refund_amount, count(status) AS line_count,
           coalesce(sum(price), 0)::DECIMAL(20,2) AS fare_total,
           bool_or(upper(status) != 'REFUNDED') AS unmarked,
           bool_or(upper(payment_method) != upper(refund_method)) AS other_method
    FROM (SELECT * FROM booking_details WHERE refund_id IS NOT NULL)
    LEFT JOIN tickets USING (ticket_id)
    LEFT JOIN bookings USING (booking_id)
    LEFT JOIN payments USING (payment_id)
    FULL JOIN refunds USING (refund_id)
    GROUP BY ALL
)
WHERE problem IS NOT NULL
