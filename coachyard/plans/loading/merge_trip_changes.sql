-- The trips table after each trip's latest usable change.
WITH deciding AS (
    SELECT * FROM $distinct_changes
    WHERE trans_action = 'DELETE' OR new_row IS NOT NULL
    QUALIFY change_seq = max(change_seq) OVER (PARTITION BY trip_id)
)
SELECT *, NULL::BIGINT AS last_change_seq FROM trips ANTI JOIN deciding USING (trip_id)
UNION ALL
SELECT trip_id, new_row.*, change_seq FROM deciding WHERE trans_action != 'DELETE'
