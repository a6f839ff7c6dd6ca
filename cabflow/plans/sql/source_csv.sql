-- Landed CSV lines as read with a header: empty text becomes null, repeated header lines left out.
SELECT source_file, line_no,
  nullif(vendor_id, '') AS vendor_id, nullif(pickup_datetime, '') AS pickup_datetime,
  nullif(dropoff_datetime, '') AS dropoff_datetime, nullif(passenger_count, '') AS passenger_count,
  nullif(trip_distance, '') AS trip_distance, nullif(pickup_longitude, '') AS pickup_longitude,
  nullif(pickup_latitude, '') AS pickup_latitude, nullif(dropoff_longitude, '') AS dropoff_longitude,
  nullif(dropoff_latitude, '') AS dropoff_latitude, nullif(total_amount, '') AS total_amount
FROM trip_csv_lines
WHERE NOT (vendor_id IS NOT DISTINCT FROM 'vendor_id'
  AND pickup_datetime IS NOT DISTINCT FROM 'pickup_datetime'
  AND dropoff_datetime IS NOT DISTINCT FROM 'dropoff_datetime'
  AND passenger_count IS NOT DISTINCT FROM 'passenger_count'
  AND trip_distance IS NOT DISTINCT FROM 'trip_distance'
  AND pickup_longitude IS NOT DISTINCT FROM 'pickup_longitude'
  AND pickup_latitude IS NOT DISTINCT FROM 'pickup_latitude'
  AND dropoff_longitude IS NOT DISTINCT FROM 'dropoff_longitude'
  AND dropoff_latitude IS NOT DISTINCT FROM 'dropoff_latitude'
  AND total_amount IS NOT DISTINCT FROM 'total_amount')
