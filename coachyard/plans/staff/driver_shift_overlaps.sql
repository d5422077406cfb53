-- Shifts that start before the same person's earlier shifts are over.
SELECT driver_id, trip_id, start_time, busy_until,
       date_diff('second', start_time, least(busy_until, end_time)) AS overlap_seconds
FROM (
    SELECT *, max(end_time) OVER (PARTITION BY driver_id ORDER BY start_time, trip_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM (SELECT v['driver_id']::BIGINT AS driver_id, v['trip_id']::BIGINT AS trip_id,
                 v['start_time']::TIMESTAMP AS start_time, v['end_time']::TIMESTAMP AS end_time
          FROM $first_sound_records WHERE table_name = 'driver_lists')
    WHERE end_time > start_time
)
WHERE start_time < busy_until
