-- However the feed is cut into batches, the verdicts are those of the batch job.
SELECT * FROM $apply_status_changes
