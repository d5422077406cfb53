-- The joint result of each trip's updates since the export.
WITH edits AS (
    SELECT trip_id, count(*) AS edit_count,
           last(new_row.trip_date_time ORDER BY change_seq) AS departure,
           last(new_row.bus_id ORDER BY change_seq) AS bus,
           coalesce(sum(new_row.available_seats::BIGINT - old_row.available_seats), 0) AS added
    FROM $distinct_changes
    WHERE trans_action = 'UPDATE' AND changed_at >= TIMESTAMP '2026-01-15'
    GROUP BY trip_id
), judged AS (
    SELECT *, CASE WHEN trip_status IS NULL THEN 'NOT_FOUND'
                   WHEN departure IS NOT NULL AND bus IN (SELECT bus_id FROM buses)
                        AND available_seats + added BETWEEN 0 AND 999 THEN 'UPDATED'
                   ELSE 'REJECTED' END AS outcome
    FROM edits LEFT JOIN trips USING (trip_id)
)
SELECT trip_id, outcome, edit_count,
       if(outcome = 'UPDATED', departure, trip_date_time) AS trip_date_time,
       if(outcome = 'UPDATED', bus, bus_id) AS bus_id,
       (available_seats + if(outcome = 'UPDATED', added, 0))::INT AS available_seats
FROM judged
