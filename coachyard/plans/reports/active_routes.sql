-- The routes of the fare report.
SELECT DISTINCT start_terminal, end_terminal FROM $timetabled_trips ORDER BY ALL
