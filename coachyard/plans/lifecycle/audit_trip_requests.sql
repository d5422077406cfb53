-- One history row per accepted request of the whole feed.
SELECT 99999 + row_number() OVER (ORDER BY request_id) AS trips_audit_id, trip_id,
       trip_date_time, trip_date_time AS new_trip_date_time,
       start_terminal, start_terminal AS new_start_terminal,
       end_terminal, end_terminal AS new_end_terminal,
       distance, distance AS new_distance,
       seats_before AS available_seats, seats_after AS new_available_seats,
       old_status AS trip_status, status_after AS new_trip_status,
       bus_id, bus_id AS new_bus_id,
       user_id, TIMESTAMP '2026-02-01 09:30:00' AS trans_date, '09:30:00' AS trans_time,
       'UPDATE' AS trans_action
FROM $replayed_requests JOIN trips USING (trip_id)
WHERE batch = 'ALL' AND accepted
