-- The ten trip fields of every CSV line, typed as the cleaner reads them.
WITH t AS (
  SELECT source_file, line_no,
    regexp_replace(vendor_id, '^\s+|\s+$', '', 'g') AS vendor_id,
    regexp_replace(pickup_datetime, '^\s+|\s+$', '', 'g') AS pickup_datetime,
    regexp_replace(dropoff_datetime, '^\s+|\s+$', '', 'g') AS dropoff_datetime,
    regexp_replace(passenger_count, '^\s+|\s+$', '', 'g') AS passenger_count,
    regexp_replace(trip_distance, '^\s+|\s+$', '', 'g') AS trip_distance,
    regexp_replace(pickup_longitude, '^\s+|\s+$', '', 'g') AS pickup_longitude,
    regexp_replace(pickup_latitude, '^\s+|\s+$', '', 'g') AS pickup_latitude,
    regexp_replace(dropoff_longitude, '^\s+|\s+$', '', 'g') AS dropoff_longitude,
    regexp_replace(dropoff_latitude, '^\s+|\s+$', '', 'g') AS dropoff_latitude,
    regexp_replace(total_amount, '^\s+|\s+$', '', 'g') AS total_amount
  FROM trip_csv_lines
)
SELECT
  CASE WHEN regexp_full_match(vendor_id, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND trunc(TRY_CAST(vendor_id AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(vendor_id AS DOUBLE)) AS INTEGER) END AS vendor_id,
  CASE WHEN regexp_full_match(pickup_datetime, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?')
       THEN TRY_CAST(
         regexp_extract(pickup_datetime, '^(\d{4}-\d{2}-\d{2})', 1) || ' '
         || coalesce(nullif(regexp_extract(pickup_datetime, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2})', 1), ''), '00:00')
         || coalesce(nullif(regexp_extract(pickup_datetime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(?:\.\d{1,6})?)', 1), ''), ':00')
         || CASE WHEN regexp_full_match(pickup_datetime, '.*[T ]\d{2}:\d{2}.*[+-]\d{2}:\d{2}') THEN right(pickup_datetime, 6) ELSE '+00:00' END
         AS TIMESTAMPTZ) END AS pickup_datetime,
  CASE WHEN regexp_full_match(dropoff_datetime, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?')
       THEN TRY_CAST(
         regexp_extract(dropoff_datetime, '^(\d{4}-\d{2}-\d{2})', 1) || ' '
         || coalesce(nullif(regexp_extract(dropoff_datetime, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2})', 1), ''), '00:00')
         || coalesce(nullif(regexp_extract(dropoff_datetime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(?:\.\d{1,6})?)', 1), ''), ':00')
         || CASE WHEN regexp_full_match(dropoff_datetime, '.*[T ]\d{2}:\d{2}.*[+-]\d{2}:\d{2}') THEN right(dropoff_datetime, 6) ELSE '+00:00' END
         AS TIMESTAMPTZ) END AS dropoff_datetime,
  CASE WHEN regexp_full_match(passenger_count, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND trunc(TRY_CAST(passenger_count AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(passenger_count AS DOUBLE)) AS INTEGER) END AS passenger_count,
  CASE WHEN regexp_full_match(trip_distance, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR lower(trip_distance) IN ('nan', 'infinity', '-infinity', '+infinity') THEN CAST(trip_distance AS DOUBLE) END AS trip_distance,
  CASE WHEN regexp_full_match(pickup_longitude, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR lower(pickup_longitude) IN ('nan', 'infinity', '-infinity', '+infinity') THEN CAST(pickup_longitude AS DOUBLE) END AS pickup_longitude,
  CASE WHEN regexp_full_match(pickup_latitude, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR lower(pickup_latitude) IN ('nan', 'infinity', '-infinity', '+infinity') THEN CAST(pickup_latitude AS DOUBLE) END AS pickup_latitude,
  CASE WHEN regexp_full_match(dropoff_longitude, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR lower(dropoff_longitude) IN ('nan', 'infinity', '-infinity', '+infinity') THEN CAST(dropoff_longitude AS DOUBLE) END AS dropoff_longitude,
  CASE WHEN regexp_full_match(dropoff_latitude, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR lower(dropoff_latitude) IN ('nan', 'infinity', '-infinity', '+infinity') THEN CAST(dropoff_latitude AS DOUBLE) END AS dropoff_latitude,
  CASE WHEN regexp_full_match(total_amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR lower(total_amount) IN ('nan', 'infinity', '-infinity', '+infinity') THEN CAST(total_amount AS DOUBLE) END AS total_amount
FROM t
