-- Fare revenue per passenger-kilometre of ended trips.
SELECT trip_date_time, trip_id, revenue, passenger_count,
       (passenger_count * distance)::DECIMAL(20,2) AS passenger_km,
       revenue::DOUBLE / nullif(passenger_km, 0)::DOUBLE AS revenue_per_km
FROM $trip_figures
WHERE upper(trip_status) = 'END' AND passenger_count > 0
ORDER BY revenue_per_km DESC, trip_id
