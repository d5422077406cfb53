-- Accounts with at least one in 200 of all bookings.
SELECT member_id, count(*) AS booking_estimate, (sum(count(*)) OVER ())::BIGINT AS total_bookings
FROM bookings
GROUP BY member_id
QUALIFY booking_estimate * 200 >= total_bookings
