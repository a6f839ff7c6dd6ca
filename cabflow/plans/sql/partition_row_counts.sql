-- Rows per stored pickup day.
SELECT pickup_year, pickup_month, pickup_day, count(*)::BIGINT AS trip_count
FROM trip_store GROUP BY pickup_year, pickup_month, pickup_day
