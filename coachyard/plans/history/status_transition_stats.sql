-- Moves between statuses, and the median hours spent in the one left.
SELECT from_status, to_status, count(*) AS move_count, count(DISTINCT trip_id) AS trip_count,
       count(since) AS timed_count,
       median(date_diff('microsecond', since, changed_at) / 3600e6) AS median_hours
FROM (
    SELECT *, upper(old_row.trip_status) AS from_status, upper(new_row.trip_status) AS to_status,
           lag(changed_at) OVER (PARTITION BY trip_id ORDER BY change_seq) AS since
    FROM $distinct_changes
    WHERE trans_action = 'INSERT' OR (trans_action = 'UPDATE' AND from_status != to_status)
)
WHERE trans_action = 'UPDATE'
GROUP BY from_status, to_status
