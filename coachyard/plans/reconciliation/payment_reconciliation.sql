-- Payments that don't match the fares of their bookings.
SELECT payment_id,
       CASE WHEN payment_amount IS NULL THEN 'NO_PAYMENT' WHEN booking_count = 0 THEN 'NO_BOOKING'
            WHEN payment_amount < fare_total THEN 'UNDERPAID'
            WHEN payment_amount > fare_total THEN 'OVERPAID' END AS problem,
       booking_count, payment_amount, fare_total,
       (payment_amount - fare_total)::DECIMAL(20,2) AS difference
FROM (
    SELECT payment_id, payment_amount, count(DISTINCT booking_id) AS booking_count,
           coalesce(sum(price), 0)::DECIMAL(20,2) AS fare_total
    FROM bookings LEFT JOIN $line_amounts USING (booking_id) FULL JOIN payments USING (payment_id)
    GROUP BY ALL
)
WHERE problem IS NOT NULL
