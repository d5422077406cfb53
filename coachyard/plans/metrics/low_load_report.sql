-- The low-load trips of 2025 with route and operator.
SELECT trip_id, start_terminal || ' -> ' || end_terminal AS route, company_name, bus_type,
       load_factor
FROM $low_load_trips
JOIN trips USING (trip_id, trip_date_time)
JOIN buses USING (bus_id)
JOIN companies USING (company_id)
WHERE trip_date_time BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-12-31'
