-- The price at the nearest rank to each quantile, per route.
SELECT start_terminal, end_terminal, n AS ticket_count, prices[1] AS min_fare,
       prices[(n + 9) // 10] AS p10_fare, prices[(n + 1) // 2] AS p50_fare,
       prices[(9 * n + 9) // 10] AS p90_fare, prices[n] AS max_fare
FROM (
    SELECT start_terminal, end_terminal, count(*) AS n, list(price ORDER BY price) AS prices
    FROM $timetabled_trips JOIN tickets USING (trip_id) GROUP BY ALL
)
