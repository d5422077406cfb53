-- Verdicts on the ticket requests, with the seats around each accepted one.
SELECT request_id, trip_id, accepted, reason, code,
       if(accepted, seats_before, NULL) AS seats_before,
       if(accepted, seats_after, NULL) AS seats_after
FROM $replayed_requests WHERE batch = 'TICKETS'
