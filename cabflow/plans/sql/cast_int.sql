-- Vendor and passenger text to int, truncating toward zero, per CSV line.
WITH t AS (
  SELECT source_file, line_no,
    regexp_replace(vendor_id, '^\s+|\s+$', '', 'g') AS vendor_id,
    regexp_replace(passenger_count, '^\s+|\s+$', '', 'g') AS passenger_count
  FROM trip_csv_lines
), d AS (
  SELECT source_file, line_no,
    CASE WHEN regexp_full_match(vendor_id, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN trunc(TRY_CAST(vendor_id AS DOUBLE)) END AS vendor_id,
    CASE WHEN regexp_full_match(passenger_count, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN trunc(TRY_CAST(passenger_count AS DOUBLE)) END AS passenger_count
  FROM t
)
SELECT source_file, line_no,
  CASE WHEN vendor_id BETWEEN -2147483648 AND 2147483647 THEN CAST(vendor_id AS INTEGER) END AS vendor_id,
  CASE WHEN passenger_count BETWEEN -2147483648 AND 2147483647 THEN CAST(passenger_count AS INTEGER) END
    AS passenger_count
FROM d
