-- One history row per change, numbered in commit order.
SELECT * EXCLUDE (change_seq) FROM $stream_trip_audit
