-- Fares plus fees minus refunds of every trip.
SELECT trip_id,
       (SELECT sum(net) FROM $line_amounts l WHERE l.trip_id = trips.trip_id AND has_booking)
           ::DECIMAL(20,2) AS net_revenue
FROM trips
