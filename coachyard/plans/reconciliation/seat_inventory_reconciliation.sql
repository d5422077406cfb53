-- Trips whose seat counter or number of tickets is off.
SELECT trip_id, available_seats, ticket_count, free_tickets,
       available_seats - free_tickets AS seat_drift,
       if(bus_capacity IS NULL, NULL, greatest(ticket_count - bus_capacity, 0)) AS excess_tickets
FROM (
    SELECT trip_id, available_seats, bus_capacity, count(ticket_id) AS ticket_count,
           count(ticket_id) FILTER (ticket_id NOT IN (SELECT ticket_id FROM $active_passengers))
               AS free_tickets
    FROM trips LEFT JOIN buses USING (bus_id) LEFT JOIN tickets USING (trip_id)
    GROUP BY trip_id, available_seats, bus_capacity
)
WHERE seat_drift != 0 OR excess_tickets > 0
