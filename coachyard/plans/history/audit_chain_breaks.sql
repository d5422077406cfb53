-- Changes that don't follow from the same trip's preceding change.
WITH changes AS (
    SELECT *, lag(change_seq) OVER (PARTITION BY trip_id ORDER BY change_seq) AS previous_seq
    FROM $distinct_changes
)
SELECT c.change_seq, c.trip_id, c.previous_seq,
       CASE WHEN c.trans_action = 'INSERT' AND p.trans_action != 'DELETE' THEN 'INSERT_OF_LIVE_TRIP'
            WHEN c.trans_action != 'INSERT' AND p.trans_action = 'DELETE' THEN 'CHANGE_AFTER_DELETE'
            WHEN c.trans_action != 'INSERT' AND (
                c.old_row.trip_date_time IS DISTINCT FROM p.new_row.trip_date_time
                OR c.old_row.start_terminal IS DISTINCT FROM p.new_row.start_terminal
                OR c.old_row.end_terminal IS DISTINCT FROM p.new_row.end_terminal
                OR c.old_row.distance IS DISTINCT FROM p.new_row.distance
                OR c.old_row.available_seats IS DISTINCT FROM p.new_row.available_seats
                OR c.old_row.trip_status IS DISTINCT FROM p.new_row.trip_status
                OR c.old_row.bus_id IS DISTINCT FROM p.new_row.bus_id) THEN 'IMAGE_MISMATCH'
            WHEN c.changed_at < p.changed_at THEN 'CLOCK_BACKWARDS' END AS problem
FROM changes c JOIN changes p ON p.change_seq = c.previous_seq
WHERE problem IS NOT NULL
