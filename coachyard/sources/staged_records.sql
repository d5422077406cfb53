-- Each staged row once, with its typed values by column name in v, its key and its outcome.
SELECT row_id, table_name, v, row_key, defaulted_columns, misfit_columns,
       CASE WHEN v IS NULL THEN 'UNREADABLE'
            WHEN misfit_columns > 0 THEN 'MISFIT'
            WHEN lacks_value THEN 'NULL_VALUE'
            WHEN is_negative
                 OR v['extend_from']::TIMESTAMP > v['extend_to']::TIMESTAMP
                 OR v['used_credits']::INT + v['remaining_credits']::INT != v['total_credits']::INT
                 OR (table_name = 'driver_lists'
                     AND v['end_time']::TIMESTAMP > v['start_time']::TIMESTAMP + INTERVAL 12 HOUR)
                THEN 'CHECK_FAILED'
            ELSE 'SOUND' END AS outcome
FROM (SELECT DISTINCT row_id, table_name FROM staged_rows)
LEFT JOIN (
    SELECT row_id,
           map_from_entries(list({'name': column_name, 'typed': typed})) AS v,
           if(bool_and(typed IS NOT NULL) FILTER (is_key),
              string_agg(typed, '|' ORDER BY place) FILTER (is_key), NULL) AS row_key,
           count(*) FILTER (NOT is_given AND default_text IS NOT NULL)::INT AS defaulted_columns,
           count(problem)::INT AS misfit_columns,
           bool_or(required AND entry IS NULL) AS lacks_value,
           bool_or(non_negative AND number < 0) AS is_negative
    FROM $staged_cells GROUP BY row_id
) USING (row_id)
