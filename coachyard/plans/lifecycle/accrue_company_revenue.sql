-- Each company's revenue after the status requests.
SELECT company_id, count(trip_id) AS ended_trips,
       coalesce(sum(net_revenue), 0)::DECIMAL(20,2) AS added_revenue,
       (any_value(company_revenue) + added_revenue)::DECIMAL(20,2) AS company_revenue
FROM companies
LEFT JOIN (
    SELECT company_id, trip_id, net_revenue
    FROM $apply_status_changes
    JOIN $trip_net_revenue USING (trip_id)
    JOIN trips USING (trip_id)
    JOIN buses USING (bus_id)
    WHERE accrued
) USING (company_id)
GROUP BY company_id
