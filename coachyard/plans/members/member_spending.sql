-- Bookings and net spending of each member.
SELECT member_id, count(DISTINCT booking_id) AS booking_count,
       max(booking_date_time) AS last_booking_at, count(ticket_id) AS line_count,
       coalesce(sum(net), 0)::DECIMAL(20,2) AS total_spending
FROM bookings LEFT JOIN $line_amounts USING (booking_id)
GROUP BY member_id
