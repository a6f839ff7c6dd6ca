WITH trips AS (
    SELECT pickup_year, pickup_month, pickup_day, trip_distance, total_amount, passenger_count FROM trip_store
    UNION ALL
    SELECT pickup_year, pickup_month, pickup_day, trip_distance, total_amount, passenger_count FROM trip_store_wide
)
SELECT
    pickup_year, pickup_month, pickup_day,
    count(*) AS total_trips,
    sum(trip_distance) AS total_distance,
    avg(trip_distance) AS average_distance,
    max(trip_distance) AS max_distance,
    sum(total_amount) AS total_revenue,
    avg(total_amount) AS average_fare,
    avg(passenger_count) AS average_passengers
FROM trips
GROUP BY ALL
