-- Ended trips that ran under 40% full.
SELECT trip_date_time, trip_id, available_seats AS empty_seats, passenger_count, load_factor
FROM $trip_figures
WHERE upper(trip_status) = 'END' AND low_load
ORDER BY passenger_count DESC, empty_seats, trip_id
