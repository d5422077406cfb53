-- Verdicts on the cancellations, with what each refunds.
SELECT request_id, trip_id, accepted, reason, code, refund_count, refund_total
FROM $replayed_requests WHERE batch = 'CANCEL'
