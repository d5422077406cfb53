-- For every month, the fares that were open before it, moved in it, and were open after it.
WITH lines AS (
    SELECT company_id, price, date_trunc('month', booking_date_time)::TIMESTAMP AS sold_in,
        least(refund_date_time, if(upper(trip_status) = 'END', trip_date_time, NULL)) AS released,
        released IS NOT DISTINCT FROM refund_date_time AS by_refund,
        greatest(sold_in, coalesce(date_trunc('month', released), 'infinity')) AS released_in
    FROM booking_details JOIN bookings USING (booking_id) JOIN tickets USING (ticket_id)
        JOIN trips USING (trip_id) JOIN buses USING (bus_id) LEFT JOIN refunds USING (refund_id)
), seen AS (
    SELECT *, unnest(generate_series(sold_in, TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS m
    FROM lines
)
SELECT company_id, year(m)::INT AS year, month(m)::INT AS month,
    sum(if(sold_in < m AND released_in >= m, price, 0))::DECIMAL(20, 2) AS opening,
    sum(if(sold_in = m, price, 0))::DECIMAL(20, 2) AS sold,
    sum(if(released_in = m AND NOT by_refund, price, 0))::DECIMAL(20, 2) AS travelled,
    sum(if(released_in = m AND by_refund, price, 0))::DECIMAL(20, 2) AS refunded,
    sum(if(released_in > m, price, 0))::DECIMAL(20, 2) AS closing
FROM seen
GROUP BY company_id, m
