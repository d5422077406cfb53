-- Each company's three routes with the most low-load trips in 2025.
SELECT company_id,
       row_number() OVER (PARTITION BY company_id ORDER BY low_load_count DESC, empty_seats DESC,
                          start_terminal, end_terminal)::INT AS route_rank,
       start_terminal, end_terminal, trip_count, low_load_count, empty_seats
FROM (
    SELECT company_id, start_terminal, end_terminal, count(*) AS trip_count,
           count(*) FILTER (low_load) AS low_load_count,
           sum(available_seats) FILTER (low_load)::BIGINT AS empty_seats
    FROM $trip_figures JOIN buses USING (bus_id) JOIN companies USING (company_id)
    WHERE upper(trip_status) = 'END'
      AND trip_date_time BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-12-31'
    GROUP BY ALL
)
WHERE low_load_count > 0
QUALIFY route_rank <= 3
