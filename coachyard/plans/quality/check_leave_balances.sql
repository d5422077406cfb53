-- Leave credits that don't add up.
SELECT row_id, v['staff_id']::BIGINT AS staff_id, v['total_credits']::INT AS total_credits,
       v['used_credits']::INT AS used_credits, v['remaining_credits']::INT AS remaining_credits,
       used_credits + remaining_credits - total_credits AS difference
FROM $staged_records WHERE table_name = 'leave_credits' AND difference != 0
