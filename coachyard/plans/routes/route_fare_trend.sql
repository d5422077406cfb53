-- Monthly mean fares against the month before and the year before.
WITH months AS (
    SELECT start_terminal, end_terminal, date_trunc('month', trip_date_time) AS first_day,
           count(*) AS ticket_count, sum(price)::DOUBLE / count(*) AS avg_fare
    FROM trips JOIN tickets USING (trip_id)
    WHERE trip_status IN ('End', 'Scheduled')
    GROUP BY ALL
)
SELECT m.start_terminal, m.end_terminal, year(m.first_day)::INT AS year,
       month(m.first_day)::INT AS month, m.ticket_count, m.avg_fare,
       m.avg_fare / nullif(a.avg_fare, 0) AS month_ratio,
       m.avg_fare / nullif(b.avg_fare, 0) AS year_ratio
FROM months m
LEFT JOIN months a ON a.start_terminal = m.start_terminal AND a.end_terminal = m.end_terminal
                  AND a.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months b ON b.start_terminal = m.start_terminal AND b.end_terminal = m.end_terminal
                  AND b.first_day = m.first_day - INTERVAL 1 YEAR
