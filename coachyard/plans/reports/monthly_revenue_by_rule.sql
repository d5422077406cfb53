-- Monthly revenue per company, over all lines and over those both extended and refunded.
SELECT all_lines, company_id, year(trip_date_time)::INT AS year,
       month(trip_date_time)::INT AS month, monthname(trip_date_time) AS month_name,
       sum(price)::DECIMAL(20,2) AS gross,
       sum(fee)::DECIMAL(20,2) AS extension_fees,
       sum(refund)::DECIMAL(20,2) AS refunds,
       sum(net)::DECIMAL(20,2) AS net_revenue
FROM (SELECT *, unnest([true, false]) AS all_lines FROM $line_amounts)
JOIN trips USING (trip_id)
JOIN buses USING (bus_id)
JOIN companies USING (company_id)
WHERE trip_date_time BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2025-12-31'
  AND (all_lines OR has_both)
GROUP BY ALL
