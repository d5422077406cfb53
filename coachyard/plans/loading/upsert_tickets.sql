-- The tickets table with the latest sound staged row of each ticket merged in.
WITH winners AS (
    SELECT v['ticket_id']::BIGINT AS ticket_id, v['seat_no'] AS seat_no,
           v['price']::DECIMAL(7,2) AS price, v['trip_id']::BIGINT AS trip_id
    FROM $staged_records
    WHERE table_name = 'tickets' AND outcome = 'SOUND'
      AND v['trip_id']::BIGINT IN (SELECT trip_id FROM trips)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY row_key)
)
SELECT ticket_id, coalesce(w.seat_no, t.seat_no) AS seat_no, coalesce(w.price, t.price) AS price,
       coalesce(w.trip_id, t.trip_id) AS trip_id,
       CASE WHEN t.trip_id IS NULL THEN 'INSERTED'
            WHEN w.seat_no != t.seat_no OR w.price != t.price OR w.trip_id != t.trip_id
                THEN 'UPDATED'
            ELSE 'UNCHANGED' END AS outcome
FROM tickets t FULL JOIN winners w USING (ticket_id)
