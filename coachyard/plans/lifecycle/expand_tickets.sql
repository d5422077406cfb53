-- One ticket per seat of every accepted ticket request.
SELECT (SELECT greatest(15760, max(ticket_id)) FROM tickets)
           + row_number() OVER (ORDER BY request_id, seat) AS ticket_id,
       'S' || seat AS seat_no, price, trip_id, request_id
FROM (
    SELECT *, unnest(generate_series(seats_before + 1, seats_after)) AS seat
    FROM $replayed_requests WHERE batch = 'TICKETS' AND accepted
)
