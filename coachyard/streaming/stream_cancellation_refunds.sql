-- The refunds of the batch job, with the ids they get when the feed arrives as one batch.
SELECT * EXCLUDE (request_id, refund_date_time) FROM $cancellation_refunds
