-- The printed fare report, line by line. Means are rounded in whole cents.
WITH means AS (
    SELECT start_terminal, end_terminal, year, month_name, sum(price) < 0 AS negative,
           (((abs(sum(price)) * 200)::HUGEINT + count(price)) // (2 * count(price)))::BIGINT
               AS cents
    FROM (SELECT *, year(trip_date_time) AS year, monthname(trip_date_time) AS month_name
          FROM $timetabled_trips) LEFT JOIN tickets USING (trip_id)
    GROUP BY start_terminal, end_terminal, GROUPING SETS ((year, month_name), ())
), printed AS (
    SELECT *, if(negative AND cents > 0, '-', '') || chr(36)
              || format('{:,}.{:02d}', cents // 100, cents % 100) AS amount
    FROM means
), routes AS (
    SELECT row_number() OVER (ORDER BY start_terminal, end_terminal) AS section_no,
           start_terminal || ' -> ' || end_terminal AS route,
           max(amount) FILTER (year IS NULL) AS period_mean,
           list(rpad(year || '-' || month_name, 101, ' ') || lpad(amount, 19, ' ')
                ORDER BY year, month_name)
               FILTER (year IS NOT NULL AND cents IS NOT NULL) AS details
    FROM printed GROUP BY start_terminal, end_terminal
), sections AS (
    SELECT section_no,
           [repeat(':', 120), '', 'Route: ' || route, '', repeat('=', 120),
            printf('%-100s %19s', 'Year-Month', 'Average fares'), repeat('=', 120)]
           || coalesce(details, ['Route ' || route || ' is not found.'])
           || [repeat('=', 120), '',
               concat('Average Fares over period (01/01/2024-31/12/2025): ', period_mean), '',
               repeat('-', 120), repeat('-', 120)] AS lines
    FROM routes
    UNION ALL
    SELECT count(*) + 1,
           ['', 'Total number of routes: ' || count(*), '',
            repeat('=', 54) || 'End Of Report' || repeat('=', 53)]
    FROM routes
)
SELECT section_no, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line_text
FROM sections
