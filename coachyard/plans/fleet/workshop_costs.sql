-- Workshop visits, their cost and the distance run, per bus.
WITH records AS $first_sound_records, visits AS (
    SELECT d.v['bus_id']::BIGINT AS bus_id, s.v['cost']::DECIMAL(10,2) AS cost
    FROM records d
    LEFT JOIN records s ON s.table_name = 'services' AND s.row_key = d.v['service_id']
    WHERE d.table_name = 'service_details'
)
SELECT *, total_cost::DOUBLE / nullif(total_distance, 0)::DOUBLE AS cost_per_km
FROM (
    SELECT bus_id, company_id,
           (SELECT count(*) FROM visits WHERE bus_id = b.bus_id) AS visit_count,
           (SELECT coalesce(sum(cost), 0)::DECIMAL(20,2) FROM visits WHERE bus_id = b.bus_id)
               AS total_cost,
           (SELECT coalesce(sum(distance), 0)::DECIMAL(20,2) FROM trips
            WHERE bus_id = b.bus_id AND upper(trip_status) = 'END') AS total_distance
    FROM buses b
)
