-- Tickets offered and their mean price per active route.
SELECT start_terminal, end_terminal, count(price) AS ticket_count,
       sum(price)::DOUBLE / count(price) AS avg_fare
FROM $timetabled_trips LEFT JOIN tickets USING (trip_id)
GROUP BY ALL
