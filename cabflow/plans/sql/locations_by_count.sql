-- Every pickup pair with its position, busiest first, ties by latitude then longitude.
SELECT row_number() OVER (ORDER BY trip_count DESC, pickup_latitude ASC NULLS LAST,
                          pickup_longitude ASC NULLS LAST)::BIGINT AS position,
       pickup_latitude, pickup_longitude, trip_count
FROM (SELECT pickup_latitude, pickup_longitude, count(*)::BIGINT AS trip_count
      FROM trip_store GROUP BY pickup_latitude, pickup_longitude)
