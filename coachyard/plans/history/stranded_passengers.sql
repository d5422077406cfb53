-- Active passengers of cancelled trips, with the next scheduled trip on the route.
SELECT booking_id, ticket_id, trip_id, price, extension_id IS NOT NULL AS is_extended,
       next_trip_id, next_departure
FROM $active_passengers
JOIN (
    SELECT c.trip_id, n.trip_id AS next_trip_id, n.trip_date_time AS next_departure
    FROM trips c
    LEFT JOIN (SELECT * FROM trips WHERE upper(trip_status) = 'SCHEDULED' AND available_seats > 0) n
      ON n.start_terminal = c.start_terminal AND n.end_terminal = c.end_terminal
     AND n.trip_date_time > c.trip_date_time
    WHERE upper(c.trip_status) = 'CANCELLED'
    QUALIFY row_number() OVER (PARTITION BY c.trip_id ORDER BY n.trip_date_time, n.trip_id) = 1
) USING (trip_id)
