-- Verdicts on the status requests.
SELECT request_id, trip_id, accepted, reason, code, old_status, new_status, accrued
FROM $replayed_requests WHERE batch = 'STATUS'
