SELECT DISTINCT
    vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude,
    dropoff_longitude, dropoff_latitude, total_amount, pickup_year, pickup_month, pickup_day, pickup_hour
FROM trip_store
