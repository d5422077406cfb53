-- What each bus ran between its workshop visits.
SELECT s.bus_id, service_date, visit_count, previous_service_date, count(trip_id) AS trip_count,
       coalesce(sum(distance), 0)::DECIMAL(20,2) AS total_distance
FROM (
    SELECT *, lag(service_date) OVER (PARTITION BY bus_id ORDER BY service_date)
                  AS previous_service_date
    FROM (SELECT v['bus_id']::BIGINT AS bus_id, v['service_date']::TIMESTAMP AS service_date,
                 count(*) AS visit_count
          FROM $first_sound_records WHERE table_name = 'service_details' GROUP BY ALL)
) s
LEFT JOIN (SELECT * FROM trips WHERE upper(trip_status) = 'END') t
  ON t.bus_id = s.bus_id AND trip_date_time < service_date
 AND trip_date_time >= coalesce(previous_service_date, TIMESTAMP '-infinity')
GROUP BY ALL
