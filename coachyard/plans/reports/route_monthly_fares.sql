-- Tickets offered and their mean price per route and month.
SELECT start_terminal, end_terminal, year(trip_date_time)::INT AS year,
       month(trip_date_time)::INT AS month, monthname(trip_date_time) AS month_name,
       count(*) AS ticket_count, sum(price)::DOUBLE / count(*) AS avg_fare
FROM $timetabled_trips JOIN tickets USING (trip_id)
GROUP BY ALL
