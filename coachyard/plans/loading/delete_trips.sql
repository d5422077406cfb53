-- Whether each trip that the feed deletes can go.
WITH shifts AS (
    SELECT v['trip_id']::BIGINT AS trip_id FROM $staged_records
    WHERE table_name = 'driver_lists' AND outcome = 'SOUND'
), counted AS (
    SELECT trip_id,
           (SELECT count(*) FROM tickets t WHERE t.trip_id = k.trip_id) AS ticket_count,
           (SELECT count(*) FROM shifts s WHERE s.trip_id = k.trip_id) AS shift_count
    FROM (SELECT DISTINCT trip_id FROM trip_changes WHERE trans_action = 'DELETE') k
)
SELECT trip_id,
       CASE WHEN trip_id NOT IN (SELECT trip_id FROM trips) THEN 'NOT_FOUND'
            WHEN ticket_count + shift_count > 0 THEN 'HAS_CHILDREN' ELSE 'DELETED' END AS outcome,
       ticket_count, shift_count
FROM counted
