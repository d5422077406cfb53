-- The request feed handled strictly one request at a time. It is replayed once with all kinds
-- together (batch 'ALL') and once for each kind alone (batch = the kind).
WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (PARTITION BY batch, trip_id ORDER BY request_id) AS turn
    FROM (SELECT DISTINCT *
          FROM (SELECT *, unnest(['ALL', request_kind]) AS batch FROM trip_requests))
), facts AS (
    SELECT f.trip_id, trip_status, available_seats, passenger_count, bus_capacity,
           count(refund_amount) AS owed_count, coalesce(sum(refund_amount), 0) AS owed_total
    FROM $trip_figures f
    LEFT JOIN buses USING (bus_id)
    LEFT JOIN $refundable_lines r ON r.trip_id = f.trip_id
    GROUP BY ALL
), informed AS MATERIALIZED (
    SELECT * FROM queue LEFT JOIN facts USING (trip_id)
), replay AS (
    SELECT batch, trip_id, 0::BIGINT AS turn, NULL::VARCHAR AS verdict,
           NULL::VARCHAR AS old_status, NULL::BIGINT AS old_seats, false AS was_refunded,
           trip_status AS status, available_seats::BIGINT AS seats, false AS refunded
    FROM informed WHERE turn = 1
    UNION ALL
    SELECT batch, trip_id, turn, verdict, status, seats, refunded,
           CASE WHEN verdict IS NOT NULL OR request_kind = 'TICKETS' THEN status
                WHEN request_kind = 'CANCEL' THEN 'CANCELLED' ELSE new_status END,
           seats + if(verdict IS NULL AND request_kind = 'TICKETS', quantity, 0),
           refunded OR (verdict IS NULL AND request_kind = 'CANCEL')
    FROM (
        SELECT q.*, s.status, s.seats, s.refunded,
               upper(s.status) AS was, upper(q.new_status) AS wanted,
               q.passenger_count - if(s.refunded, q.owed_count, 0) AS aboard,
               CASE q.request_kind
               WHEN 'CANCEL' THEN CASE
                   WHEN was IS NULL THEN 'TRIP_NOT_FOUND -20001'
                   WHEN was = 'CANCELLED' THEN 'ALREADY_CANCELLED -20002'
                   WHEN was = 'END' THEN 'ALREADY_ENDED -20003'
                   WHEN bus_capacity IS NULL THEN 'BUS_NOT_FOUND -20001' END
               WHEN 'TICKETS' THEN CASE
                   WHEN coalesce(quantity, 0) <= 0 THEN 'BAD_QUANTITY -20001'
                   WHEN coalesce(price, 0) <= 0 THEN 'BAD_PRICE -20002'
                   WHEN was IS NULL THEN 'TRIP_NOT_FOUND -20003'
                   WHEN was != 'PLANNING' THEN 'NOT_PLANNING -20004'
                   WHEN bus_capacity IS NULL THEN 'BUS_NOT_FOUND -20005'
                   WHEN s.seats + quantity > bus_capacity THEN 'OVER_CAPACITY -20006' END
               WHEN 'STATUS' THEN CASE
                   WHEN was IS NULL THEN 'TRIP_NOT_FOUND'
                   WHEN coalesce(wanted, '') NOT IN ('SCHEDULED', 'END', 'CANCELLED')
                       THEN 'INVALID_STATUS -20013'
                   WHEN was = 'END' THEN 'ALREADY_ENDED -20008'
                   WHEN bus_capacity IS NULL THEN 'BUS_NOT_FOUND -20001'
                   WHEN wanted = 'CANCELLED' THEN NULL
                   WHEN wanted = 'END' THEN if(aboard < 15, 'TOO_FEW_TO_END -20009', NULL)
                   WHEN was = 'PLANNING' THEN if(s.seats < 15, 'TOO_FEW_SEATS -20009', NULL)
                   WHEN aboard < 15 THEN 'ONLY_CANCEL_ALLOWED -20010' END
               ELSE 'UNKNOWN_KIND' END AS verdict
        FROM replay s
        JOIN informed q
          ON q.batch = s.batch AND q.trip_id IS NOT DISTINCT FROM s.trip_id AND q.turn = s.turn + 1
    )
)
SELECT q.batch, request_id, request_kind, q.trip_id, price, quantity, new_status, user_id,
       verdict IS NULL AS accepted,
       string_split(verdict, ' ')[1] AS reason,
       string_split(verdict, ' ')[2]::INT AS code,
       old_status, status AS status_after,
       old_seats::INT AS seats_before, seats::INT AS seats_after,
       passenger_count - if(refunded, owed_count, 0) AS passengers_after,
       if(refunded AND NOT was_refunded, owed_count, 0) AS refund_count,
       if(refunded AND NOT was_refunded, owed_total, 0)::DECIMAL(20,2) AS refund_total,
       coalesce(upper(old_status) = 'SCHEDULED' AND upper(status) = 'END', false) AS accrued
FROM replay s
JOIN informed q
  ON q.batch = s.batch AND q.trip_id IS NOT DISTINCT FROM s.trip_id AND q.turn = s.turn
