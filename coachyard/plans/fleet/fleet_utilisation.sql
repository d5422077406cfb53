-- How hard each bus works.
SELECT bus_id, company_id, count(trip_id) AS trip_count,
       coalesce(sum(distance), 0)::DECIMAL(20,2) AS total_distance,
       count(DISTINCT trip_date_time::DATE) AS active_days,
       count(*) FILTER (start_terminal != last_stop) AS repositionings,
       max(date_diff('microsecond', last_departure, trip_date_time)) / 3600e6 AS longest_gap_hours
FROM buses
LEFT JOIN (
    SELECT *, lag(end_terminal) OVER rota AS last_stop,
           lag(trip_date_time) OVER rota AS last_departure
    FROM trips WHERE upper(trip_status) = 'END'
    WINDOW rota AS (PARTITION BY bus_id ORDER BY trip_date_time, trip_id)
) USING (bus_id)
GROUP BY bus_id, company_id
