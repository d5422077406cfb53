-- Tickets priced far from the lower median of their route.
SELECT ticket_id, trip_id, price, median_fare, if(price > median_fare, 'HIGH', 'LOW') AS direction
FROM tickets
JOIN trips USING (trip_id)
JOIN (
    SELECT start_terminal, end_terminal,
           list(price ORDER BY price)[(count(*) + 1) // 2] AS median_fare
    FROM tickets JOIN trips USING (trip_id) GROUP BY ALL
) USING (start_terminal, end_terminal)
WHERE median_fare > 0 AND (price > 5 * median_fare OR 5 * price < median_fare)
