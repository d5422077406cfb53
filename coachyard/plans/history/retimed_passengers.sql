-- Active passengers whose departure differs from the one announced when they booked.
SELECT booking_id, ticket_id, p.trip_id, c.new_row.trip_date_time AS booked_departure,
       t.trip_date_time AS current_departure,
       date_diff('microsecond', booked_departure, current_departure) / 60e6 AS moved_minutes
FROM $active_passengers p
JOIN bookings USING (booking_id)
JOIN trips t ON t.trip_id = p.trip_id
JOIN $distinct_changes c ON c.trip_id = p.trip_id AND c.changed_at <= booking_date_time
WHERE trans_action != 'DELETE' AND booked_departure IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY booking_id, ticket_id
                           ORDER BY changed_at DESC, change_seq DESC) = 1
    AND booked_departure != current_departure
