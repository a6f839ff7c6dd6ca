-- Distance, coordinate and amount text to double, per CSV line.
WITH t AS (
  SELECT source_file, line_no,
    regexp_replace(trip_distance, '^\s+|\s+$', '', 'g') AS trip_distance,
    regexp_replace(pickup_longitude, '^\s+|\s+$', '', 'g') AS pickup_longitude,
    regexp_replace(pickup_latitude, '^\s+|\s+$', '', 'g') AS pickup_latitude,
    regexp_replace(dropoff_longitude, '^\s+|\s+$', '', 'g') AS dropoff_longitude,
    regexp_replace(dropoff_latitude, '^\s+|\s+$', '', 'g') AS dropoff_latitude,
    regexp_replace(total_amount, '^\s+|\s+$', '', 'g') AS total_amount
  FROM trip_csv_lines
)
SELECT source_file, line_no,
  CASE WHEN regexp_full_match(trip_distance, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         OR lower(trip_distance) IN ('nan', 'infinity', '-infinity', '+infinity')
       THEN CAST(trip_distance AS DOUBLE) END AS trip_distance,
  CASE WHEN regexp_full_match(pickup_longitude, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         OR lower(pickup_longitude) IN ('nan', 'infinity', '-infinity', '+infinity')
       THEN CAST(pickup_longitude AS DOUBLE) END AS pickup_longitude,
  CASE WHEN regexp_full_match(pickup_latitude, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         OR lower(pickup_latitude) IN ('nan', 'infinity', '-infinity', '+infinity')
       THEN CAST(pickup_latitude AS DOUBLE) END AS pickup_latitude,
  CASE WHEN regexp_full_match(dropoff_longitude, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         OR lower(dropoff_longitude) IN ('nan', 'infinity', '-infinity', '+infinity')
       THEN CAST(dropoff_longitude AS DOUBLE) END AS dropoff_longitude,
  CASE WHEN regexp_full_match(dropoff_latitude, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         OR lower(dropoff_latitude) IN ('nan', 'infinity', '-infinity', '+infinity')
       THEN CAST(dropoff_latitude AS DOUBLE) END AS dropoff_latitude,
  CASE WHEN regexp_full_match(total_amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         OR lower(total_amount) IN ('nan', 'infinity', '-infinity', '+infinity')
       THEN CAST(total_amount AS DOUBLE) END AS total_amount
FROM t
