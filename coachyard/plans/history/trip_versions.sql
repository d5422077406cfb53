-- Each version of each trip with its validity.
SELECT trip_id, row_number() OVER (PARTITION BY trip_id ORDER BY change_seq) AS version_no,
       change_seq, new_row.*, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT *, lead(changed_at) OVER (PARTITION BY trip_id ORDER BY change_seq) AS valid_to
    FROM $distinct_changes
)
WHERE trans_action != 'DELETE'
