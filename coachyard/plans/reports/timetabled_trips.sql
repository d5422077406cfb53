-- The trips that count for the fare report of 2024-2025.
SELECT * FROM trips
WHERE trip_status IN ('End', 'Scheduled')
  AND trip_date_time BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2025-12-31'
