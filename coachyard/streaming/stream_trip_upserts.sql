-- In whatever order the changes arrive, the table is that of the batch job.
SELECT * FROM $merge_trip_changes
