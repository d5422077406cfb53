-- Bookings paid within 24 hours of being made.
SELECT booking_id, member_id, payment_id, payment_amount,
       date_diff('microsecond', booking_date_time, payment_date_time) / 1e6 AS delay_seconds
FROM bookings JOIN payments USING (payment_id)
WHERE abs(delay_seconds) <= 86400
