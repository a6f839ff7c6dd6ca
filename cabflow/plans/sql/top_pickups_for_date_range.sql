-- The ten busiest pickup pairs over the first half of the stored pickup days.
WITH days AS (
  SELECT make_date(pickup_year, pickup_month, pickup_day) AS d, * FROM trip_store
), bounds AS (
  SELECT min(d) AS lo, min(d) + CAST(floor((max(d) - min(d)) / 2) AS INTEGER) AS hi FROM days
)
SELECT pickup_latitude, pickup_longitude, count(*)::BIGINT AS trip_count
FROM days, bounds WHERE d BETWEEN lo AND hi
GROUP BY pickup_latitude, pickup_longitude
ORDER BY trip_count DESC, pickup_latitude ASC NULLS LAST, pickup_longitude ASC NULLS LAST
LIMIT 10
