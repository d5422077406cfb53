-- Active passengers of every trip.
SELECT trip_id, passenger_count FROM $trip_figures
