-- Passengers, revenue and warning flags of scheduled trips with sales.
SELECT trip_id, passenger_count, revenue, load_factor,
       passenger_count < 15 AS below_minimum, low_load
FROM $trip_figures WHERE upper(trip_status) = 'SCHEDULED' AND passenger_count > 0
