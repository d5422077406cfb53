-- Period revenue of each active company, with the grand total.
SELECT *, (sum(net_revenue) OVER ())::DECIMAL(20,2) AS total_revenue,
       count(*) OVER () AS company_count
FROM (
    SELECT company_id, company_name, coalesce(sum(net_revenue), 0)::DECIMAL(20,2) AS net_revenue
    FROM $active_companies LEFT JOIN $company_monthly_revenue USING (company_id)
    GROUP BY ALL
)
