-- Trips per exact pickup pair.
SELECT pickup_latitude, pickup_longitude, count(*)::BIGINT AS trip_count
FROM trip_store GROUP BY pickup_latitude, pickup_longitude
