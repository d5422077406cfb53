-- What closing each departed scheduled trip credits or refunds.
SELECT trip_id, passenger_count,
       if(passenger_count >= 15, 'End', 'CANCELLED') AS new_status,
       if(new_status = 'End', distance, 0)::DECIMAL(20,2) AS added_distance,
       if(new_status = 'End', coalesce(net_revenue, 0), 0)::DECIMAL(20,2) AS added_revenue,
       if(new_status = 'End', 0, coalesce(owed_count, 0)) AS refund_count,
       if(new_status = 'End', 0, coalesce(owed_total, 0))::DECIMAL(20,2) AS refund_total
FROM $trip_figures
JOIN buses USING (bus_id)
JOIN $trip_net_revenue USING (trip_id)
LEFT JOIN (SELECT trip_id, count(*) AS owed_count, sum(refund_amount) AS owed_total
           FROM $refundable_lines GROUP BY trip_id) USING (trip_id)
WHERE upper(trip_status) = 'SCHEDULED' AND trip_date_time < TIMESTAMP '2026-02-01 09:30:00'
