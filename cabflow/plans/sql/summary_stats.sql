-- Seven whole-table metrics over the stored trips; zeros for an empty table.
SELECT count(*)::BIGINT AS total_trips,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE sum(trip_distance) END AS total_distance,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(trip_distance) END AS average_distance,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE max(trip_distance) END AS max_distance,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE sum(total_amount) END AS total_revenue,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(total_amount) END AS average_fare,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(passenger_count) END AS average_passengers
FROM trip_store
