-- The trips table with the sound, new staged trips added.
SELECT *, false AS inserted FROM trips
UNION ALL
SELECT v['trip_id']::BIGINT, v['trip_date_time']::TIMESTAMP, v['start_terminal'], v['end_terminal'],
       v['distance']::DECIMAL(10,2), v['available_seats']::INT, v['trip_status'],
       v['bus_id']::BIGINT, true
FROM $first_sound_records
WHERE table_name = 'trips'
  AND v['trip_id']::BIGINT NOT IN (SELECT trip_id FROM trips)
  AND v['bus_id']::BIGINT IN (SELECT bus_id FROM buses)
