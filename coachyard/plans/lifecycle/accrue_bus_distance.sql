-- Each odometer after the status requests.
SELECT bus_id, count(trip_id) AS ended_trips,
       coalesce(sum(distance), 0)::DECIMAL(20,2) AS added_distance,
       (any_value(travelled_distance) + added_distance)::DECIMAL(20,2) AS travelled_distance
FROM buses
LEFT JOIN (SELECT * FROM trips JOIN $apply_status_changes USING (trip_id) WHERE accrued)
USING (bus_id)
GROUP BY bus_id
