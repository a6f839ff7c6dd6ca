-- Departures and arrivals per hundredth of a degree and hour of day.
WITH points AS (
    SELECT pickup_latitude AS lat, pickup_longitude AS lon, hour(pickup_datetime) AS hour, 1 AS departure FROM trip_store
    UNION ALL
    SELECT dropoff_latitude, dropoff_longitude, hour(dropoff_datetime), 0 FROM trip_store
)
SELECT floor(round(lat * 1000000) / 10000)::INT AS lat_cell, floor(round(lon * 1000000) / 10000)::INT AS lon_cell,
       hour::INT AS hour, sum(departure)::BIGINT AS departures, sum(1 - departure)::BIGINT AS arrivals,
       sum(1 - 2 * departure)::BIGINT AS surplus
FROM points
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY ALL
