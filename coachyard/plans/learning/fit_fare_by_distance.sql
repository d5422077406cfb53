-- The least-squares line of price on distance per company and bus type.
SELECT company_id, upper(buses.bus_type) AS bus_type, count(*) AS ticket_count,
       if(min(distance) < max(distance), regr_intercept(price, distance), NULL) AS base_fare,
       if(min(distance) < max(distance), regr_slope(price, distance), NULL) AS rate_per_km,
       if(min(distance) < max(distance) AND min(price) < max(price), regr_r2(price, distance), NULL)
           AS r_squared
FROM tickets JOIN trips USING (trip_id) JOIN buses USING (bus_id)
WHERE distance > 0
GROUP BY 1, 2
