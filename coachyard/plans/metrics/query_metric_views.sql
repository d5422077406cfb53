-- Monthly revenue of ended trips, and the part of it made on low-load trips.
SELECT year(trip_date_time)::INT AS year, month(trip_date_time)::INT AS month,
       count(*) AS trip_count,
       sum(revenue)::DECIMAL(20,2) AS revenue,
       count(*) FILTER (low_load) AS low_load_count,
       coalesce(sum(revenue) FILTER (low_load), 0)::DECIMAL(20,2) AS low_load_revenue
FROM $trip_figures
WHERE upper(trip_status) = 'END' AND passenger_count > 0
GROUP BY 1, 2
