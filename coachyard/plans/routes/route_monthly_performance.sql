-- Load and yield of ended trips per route and month.
SELECT *, passenger_count / nullif(empty_seats + passenger_count, 0) AS load_factor,
       revenue::DOUBLE / nullif(passenger_km, 0)::DOUBLE AS revenue_per_km
FROM (
    SELECT start_terminal, end_terminal, year(trip_date_time)::INT AS year,
           month(trip_date_time)::INT AS month, count(*) AS trip_count,
           sum(f.passenger_count)::BIGINT AS passenger_count,
           sum(available_seats)::BIGINT AS empty_seats, sum(revenue)::DECIMAL(20,2) AS revenue,
           sum(f.passenger_count * distance)::DECIMAL(20,2) AS passenger_km
    FROM $trip_figures f WHERE upper(trip_status) = 'END' GROUP BY ALL
)
