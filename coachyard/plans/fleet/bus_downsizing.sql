-- The smallest sufficient bus of the same company for each low-load trip.
SELECT trip_id, passenger_count, own.bus_capacity, other.bus_id AS smaller_bus_id,
       other.bus_capacity AS smaller_capacity
FROM $trip_figures t
JOIN buses own ON own.bus_id = t.bus_id
LEFT JOIN buses other
  ON other.company_id = own.company_id AND other.joined_date <= trip_date_time
 AND other.bus_capacity >= passenger_count AND other.bus_capacity < own.bus_capacity
WHERE upper(trip_status) = 'END' AND low_load
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY other.bus_capacity, other.bus_id) = 1
