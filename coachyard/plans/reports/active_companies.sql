-- Companies with a trip in 2024-2025.
SELECT DISTINCT company_id, company_name
FROM trips JOIN buses USING (bus_id) JOIN companies USING (company_id)
WHERE trip_date_time BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2025-12-31'
ORDER BY company_name, company_id
