-- Shortest distance and fewest legs between terminals, improved one leg at a time.
WITH RECURSIVE legs AS MATERIALIZED (
    SELECT start_terminal, end_terminal, min(distance)::DECIMAL(20,2) AS distance
    FROM trips
    WHERE trip_status IN ('End', 'Scheduled') AND distance > 0 AND start_terminal != end_terminal
    GROUP BY ALL
), paths (start_terminal, end_terminal, shortest_distance, fewest_legs)
USING KEY (start_terminal, end_terminal) AS (
    SELECT *, 1 FROM legs
    UNION ALL
    SELECT n.start_terminal, n.end_terminal, least(n.distance, known.shortest_distance),
           least(n.leg_count, known.fewest_legs)
    FROM (
        SELECT p.start_terminal, l.end_terminal,
               min(p.shortest_distance + l.distance)::DECIMAL(20,2) AS distance,
               min(p.fewest_legs) + 1 AS leg_count
        FROM paths p JOIN legs l ON l.start_terminal = p.end_terminal
        WHERE p.start_terminal != l.end_terminal
        GROUP BY ALL
    ) n
    LEFT JOIN recurring.paths known USING (start_terminal, end_terminal)
    WHERE known.fewest_legs IS NULL OR n.distance < known.shortest_distance
       OR n.leg_count < known.fewest_legs
)
SELECT * FROM paths
