-- Used leave credits that differ from the approved days of leave.
SELECT coalesce(v['leave_credit_year']::INT, year(v['from_date']::TIMESTAMP)::INT)
           AS leave_credit_year,
       v['leave_type_id']::BIGINT AS leave_type_id, v['staff_id']::BIGINT AS staff_id,
       max(v['used_credits']::INT) AS used_credits,
       coalesce(sum(v['total_days']::INT), 0)::BIGINT AS approved_days
FROM $first_sound_records
WHERE table_name = 'leave_credits' OR upper(v['leave_application_status']) = 'APPROVED'
GROUP BY ALL HAVING used_credits IS DISTINCT FROM approved_days
