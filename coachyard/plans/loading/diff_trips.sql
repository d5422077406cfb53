-- How the stored trips differ from the trips after the change feed.
SELECT trip_id,
       CASE WHEN a.present IS NULL THEN 'INSERT' WHEN b.present IS NULL THEN 'DELETE'
            ELSE 'UPDATE' END AS trans_action,
       if(trans_action = 'UPDATE', concat_ws(',',
           if(a.trip_date_time IS DISTINCT FROM b.trip_date_time, 'trip_date_time', NULL),
           if(a.start_terminal IS DISTINCT FROM b.start_terminal, 'start_terminal', NULL),
           if(a.end_terminal IS DISTINCT FROM b.end_terminal, 'end_terminal', NULL),
           if(a.distance IS DISTINCT FROM b.distance, 'distance', NULL),
           if(a.available_seats IS DISTINCT FROM b.available_seats, 'available_seats', NULL),
           if(a.trip_status IS DISTINCT FROM b.trip_status, 'trip_status', NULL),
           if(a.bus_id IS DISTINCT FROM b.bus_id, 'bus_id', NULL)), NULL) AS changed_columns,
       a.trip_status AS old_status, b.trip_status AS new_status
FROM (SELECT *, true AS present FROM trips) a
FULL JOIN (SELECT *, true AS present FROM $merge_trip_changes) b USING (trip_id)
WHERE changed_columns IS DISTINCT FROM ''
