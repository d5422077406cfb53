-- What each user changed on each day of 2025.
SELECT CAST(trans_date AS DATE) AS audit_day, user_id,
    count(*) FILTER (trans_action = 'INSERT') AS inserts,
    count(*) FILTER (trans_action = 'UPDATE') AS updates,
    count(*) FILTER (trans_action = 'DELETE') AS deletes,
    count(DISTINCT trip_id) AS trip_count,
    count(*) FILTER (trans_action = 'UPDATE' AND (
        trip_date_time IS DISTINCT FROM new_trip_date_time)) AS departure_changes,
    count(*) FILTER (trans_action = 'UPDATE' AND (
        start_terminal IS DISTINCT FROM new_start_terminal
        OR end_terminal IS DISTINCT FROM new_end_terminal
        OR distance IS DISTINCT FROM new_distance)) AS route_changes,
    count(*) FILTER (trans_action = 'UPDATE' AND (
        available_seats IS DISTINCT FROM new_available_seats)) AS seat_changes,
    count(*) FILTER (trans_action = 'UPDATE' AND (
        trip_status IS DISTINCT FROM new_trip_status)) AS status_changes,
    count(*) FILTER (trans_action = 'UPDATE' AND (
        bus_id IS DISTINCT FROM new_bus_id)) AS bus_changes,
    min(trips_audit_id) AS first_audit_id, max(trips_audit_id) AS last_audit_id
FROM $audit_trip_changes
WHERE year(trans_date) = 2025
GROUP BY ALL
