-- The summary over the first half of the stored pickup days (first day to the midpoint day).
WITH days AS (
  SELECT make_date(pickup_year, pickup_month, pickup_day) AS d, * FROM trip_store
), bounds AS (
  SELECT min(d) AS lo, min(d) + CAST(floor((max(d) - min(d)) / 2) AS INTEGER) AS hi FROM days
), chosen AS (
  SELECT days.* FROM days, bounds WHERE d BETWEEN lo AND hi
)
SELECT count(*)::BIGINT AS total_trips,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE sum(trip_distance) END AS total_distance,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(trip_distance) END AS average_distance,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE max(trip_distance) END AS max_distance,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE sum(total_amount) END AS total_revenue,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(total_amount) END AS average_fare,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(passenger_count) END AS average_passengers
FROM chosen
