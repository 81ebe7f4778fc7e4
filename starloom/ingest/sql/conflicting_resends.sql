WITH offered AS (SELECT * FROM ${offered_trips}),
kept AS (
    SELECT *, 'stored' AS winner FROM raw_trips
    UNION ALL
    SELECT * EXCLUDE (file_id, line_no, inserted), 'file' FROM offered WHERE inserted
)
SELECT file_id, line_no, trip_id, winner,
       concat_ws(
           ',',
           if(offered.pickup_datetime = kept.pickup_datetime, NULL, 'pickup_datetime'),
           if(offered.dropoff_datetime = kept.dropoff_datetime, NULL, 'dropoff_datetime'),
           if(offered.passenger_count = kept.passenger_count, NULL, 'passenger_count'),
           if(offered.trip_distance = kept.trip_distance, NULL, 'trip_distance'),
           if(offered.fare_amount = kept.fare_amount, NULL, 'fare_amount'),
           if(offered.tip_amount = kept.tip_amount, NULL, 'tip_amount'),
           if(offered.total_amount = kept.total_amount, NULL, 'total_amount')
       ) AS changed_fields
FROM offered
JOIN kept USING (trip_id)
WHERE NOT inserted AND changed_fields <> ''
