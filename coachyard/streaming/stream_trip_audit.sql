-- The history of the change feed, with the ids it gets when it arrives as one batch.
SELECT change_seq, 99999 + row_number() OVER (ORDER BY change_seq) AS trips_audit_id, trip_id,
       base.trip_date_time, updated.trip_date_time AS new_trip_date_time,
       base.start_terminal, updated.start_terminal AS new_start_terminal,
       base.end_terminal, updated.end_terminal AS new_end_terminal,
       base.distance, updated.distance AS new_distance,
       base.available_seats, updated.available_seats AS new_available_seats,
       base.trip_status, updated.trip_status AS new_trip_status,
       base.bus_id, updated.bus_id AS new_bus_id,
       user_id, changed_at AS trans_date, strftime(changed_at, '%H:%M:%S') AS trans_time,
       trans_action
FROM (
    SELECT *, if(trans_action = 'INSERT', new_row, old_row) AS base,
           if(trans_action = 'UPDATE', new_row, NULL) AS updated
    FROM $distinct_changes
)
