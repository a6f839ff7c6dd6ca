-- The ten busiest exact pickup pairs.
SELECT pickup_latitude, pickup_longitude, count(*)::BIGINT AS trip_count
FROM trip_store GROUP BY pickup_latitude, pickup_longitude
ORDER BY trip_count DESC, pickup_latitude ASC NULLS LAST, pickup_longitude ASC NULLS LAST
LIMIT 10
