-- Every trip with its active passengers, their fares and its load.
SELECT *,
       passenger_count / nullif(available_seats + passenger_count, 0) AS load_factor,
       coalesce(passenger_count > 0 AND load_factor < 0.4, false) AS low_load
FROM (
    SELECT trips.*,
           count(p.ticket_id) AS passenger_count,
           coalesce(sum(p.price), 0)::DECIMAL(20,2) AS revenue
    FROM trips LEFT JOIN $active_passengers p ON p.trip_id = trips.trip_id
    GROUP BY ALL
)
