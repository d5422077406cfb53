-- Shifts of more than twelve hours.
SELECT row_id, v['trip_id']::BIGINT AS trip_id, v['driver_id']::BIGINT AS driver_id,
       date_diff('second', v['start_time']::TIMESTAMP, v['end_time']::TIMESTAMP) AS shift_seconds
FROM $staged_records WHERE table_name = 'driver_lists' AND shift_seconds > 43200
