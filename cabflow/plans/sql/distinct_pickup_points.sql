-- Number of distinct exact pickup pairs.
SELECT count(*)::BIGINT AS distinct_points
FROM (SELECT DISTINCT pickup_latitude, pickup_longitude FROM trip_store)
