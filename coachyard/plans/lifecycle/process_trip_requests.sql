-- Verdicts on the whole feed, with the trip just after each request.
SELECT request_id, request_kind, trip_id, accepted, reason, code,
       status_after, seats_after, passengers_after
FROM $replayed_requests WHERE batch = 'ALL'
