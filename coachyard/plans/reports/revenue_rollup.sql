-- Sales per company and overall, by month, by year and for all time.
SELECT coalesce(company, 'all') AS company_key,
       coalesce(month_key, year_key, 'all') AS period_key,
       count(*) AS line_count,
       count(DISTINCT trip_id) AS trip_count,
       count(DISTINCT booking_id) AS booking_count,
       coalesce(sum(price), 0)::DECIMAL(20,2) AS gross,
       coalesce(sum(net), 0)::DECIMAL(20,2) AS net_revenue
FROM (
    SELECT *, company_id::VARCHAR AS company, strftime(trip_date_time, '%Y-%m') AS month_key,
           strftime(trip_date_time, '%Y') AS year_key
    FROM $line_amounts JOIN trips USING (trip_id) JOIN buses USING (bus_id)
)
GROUP BY GROUPING SETS ((company), ()), GROUPING SETS ((month_key), (year_key), ())
