-- The number of routes in the fare report.
SELECT count(*) AS route_count FROM $active_routes
