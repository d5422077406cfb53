-- Seats with more than one active line.
SELECT trip_id, seat_no, count(*) AS line_count, count(DISTINCT ticket_id) AS ticket_count,
       count(DISTINCT booking_id) AS booking_count, min(booking_id) AS first_booking_id
FROM $active_passengers JOIN tickets USING (ticket_id, trip_id)
WHERE seat_no != 'OPEN'
GROUP BY trip_id, seat_no HAVING count(*) > 1
