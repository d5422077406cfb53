-- However the feed is cut into batches, the tickets are those of the batch job.
SELECT * FROM $expand_tickets
