-- The grand total and the number of active companies.
SELECT coalesce(sum(net_revenue), 0)::DECIMAL(20,2) AS total_revenue, count(*) AS company_count
FROM $company_revenue_totals
