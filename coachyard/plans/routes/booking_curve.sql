-- Sales per route and day before departure, and the share booked by then.
SELECT *, sum(line_count) OVER (route ORDER BY days_ahead DESC) / sum(line_count) OVER route
              AS booked_share
FROM (
    SELECT start_terminal, end_terminal,
           greatest(trip_date_time::DATE - booking_date_time::DATE, 0)::INT AS days_ahead,
           count(*) AS line_count, sum(price)::DOUBLE / count(*) AS avg_fare
    FROM $active_passengers JOIN bookings USING (booking_id) JOIN trips USING (trip_id)
    WHERE upper(trip_status) = 'END'
    GROUP BY ALL
)
WINDOW route AS (PARTITION BY start_terminal, end_terminal)
