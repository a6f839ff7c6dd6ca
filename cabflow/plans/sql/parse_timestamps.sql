-- Pickup and dropoff text parsed into UTC timestamps, per CSV line.
WITH t AS (
  SELECT source_file, line_no,
    regexp_replace(pickup_datetime, '^\s+|\s+$', '', 'g') AS pickup_datetime,
    regexp_replace(dropoff_datetime, '^\s+|\s+$', '', 'g') AS dropoff_datetime
  FROM trip_csv_lines
)
SELECT source_file, line_no,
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
         AS TIMESTAMPTZ) END AS dropoff_datetime
FROM t
