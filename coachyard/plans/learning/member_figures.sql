-- The three figures by which members are clustered.
SELECT member_id, (DATE '2026-02-01' - max(booking_date_time)::DATE)::INT AS idle_days,
       count(DISTINCT booking_id) AS booking_count,
       coalesce(sum(price), 0)::DECIMAL(20,2) AS fare_total
FROM bookings LEFT JOIN $line_amounts USING (booking_id)
GROUP BY member_id
