-- The timetable at the start of July 2025.
WITH changes AS $distinct_changes, last_before AS (
    SELECT * FROM changes WHERE changed_at <= TIMESTAMP '2025-07-01'
    QUALIFY change_seq = max(change_seq) OVER (PARTITION BY trip_id)
), first_after AS (
    SELECT * FROM changes ANTI JOIN last_before USING (trip_id)
    QUALIFY change_seq = min(change_seq) OVER (PARTITION BY trip_id)
)
SELECT *, 'STORED' AS basis FROM trips ANTI JOIN changes USING (trip_id)
UNION ALL SELECT trip_id, new_row.*, 'LAST_CHANGE' FROM last_before WHERE trans_action != 'DELETE'
UNION ALL SELECT trip_id, old_row.*, 'NEXT_CHANGE' FROM first_after WHERE trans_action != 'INSERT'
