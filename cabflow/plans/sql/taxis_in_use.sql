-- Every start of a trip or of a day counts the trips under way then.
WITH trips AS (
    SELECT epoch_us(pickup_datetime) AS a, epoch_us(dropoff_datetime) AS b FROM trip_store WHERE dropoff_datetime > pickup_datetime
), days AS (
    SELECT DISTINCT unnest(range(a // 86400000000, (b - 1) // 86400000000 + 1)) AS day FROM trips
), moments AS (
    SELECT DISTINCT day, greatest(a, day * 86400000000) AS moment
    FROM trips JOIN days ON a < (day + 1) * 86400000000 AND b > day * 86400000000
), counts AS (
    SELECT day, moment, (SELECT count(*) FROM trips WHERE a <= moment AND b > moment) AS under_way FROM moments
), hours AS (
    SELECT day, sum(least(b, (day + 1) * 86400000000) - greatest(a, day * 86400000000)) / 3.6e9 AS taxi_hours
    FROM trips JOIN days ON a < (day + 1) * 86400000000 AND b > day * 86400000000 GROUP BY day
)
SELECT DATE '1970-01-01' + day::INT AS day, any_value(taxi_hours) AS taxi_hours, max(under_way) AS peak_trips,
       make_timestamp(arg_min(moment, (-under_way, moment))) AS peak_at
FROM counts JOIN hours USING (day) GROUP BY day
