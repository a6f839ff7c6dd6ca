-- The summary of the stored table with every row removed.
SELECT count(*)::BIGINT AS total_trips,
       0.0::DOUBLE AS total_distance, 0.0::DOUBLE AS average_distance, 0.0::DOUBLE AS max_distance,
       0.0::DOUBLE AS total_revenue, 0.0::DOUBLE AS average_fare, 0.0::DOUBLE AS average_passengers
FROM trip_store WHERE pickup_datetime IS NULL
