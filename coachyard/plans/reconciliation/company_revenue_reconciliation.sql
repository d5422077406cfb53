-- Stored, earned and reported revenue of each company.
SELECT company_id, count(DISTINCT trip_id) AS ended_trips,
       any_value(company_revenue)::DECIMAL(20,2) AS stored_revenue,
       coalesce(sum(net) FILTER (has_booking), 0)::DECIMAL(20,2) AS earned_revenue,
       coalesce(sum(net) FILTER (has_both), 0)::DECIMAL(20,2) AS reported_revenue,
       (stored_revenue - earned_revenue)::DECIMAL(20,2) AS ledger_gap,
       (earned_revenue - reported_revenue)::DECIMAL(20,2) AS report_gap
FROM companies
LEFT JOIN buses USING (company_id)
LEFT JOIN (SELECT * FROM trips WHERE upper(trip_status) = 'END') USING (bus_id)
LEFT JOIN $line_amounts USING (trip_id)
GROUP BY company_id
