-- The true numbers of distinct travellers, which the sketches estimate.
SELECT start_terminal, end_terminal, period_key, count(*) AS line_count,
       count(DISTINCT upper(passenger_ic)) AS travellers
FROM (
    SELECT *, unnest([strftime(trip_date_time, '%Y-%m'), strftime(trip_date_time, '%Y'), 'all'])
                  AS period_key
    FROM $active_passengers JOIN trips USING (trip_id)
    WHERE upper(trip_status) = 'END' AND upper(passenger_ic) NOT IN ('UNKNOWN', '')
)
GROUP BY ALL
