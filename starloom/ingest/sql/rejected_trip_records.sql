WITH judged AS (
    SELECT file_id, line_no, line_text,
           CASE
               WHEN pickup_datetime IS NULL THEN ['pickup_datetime', text.pickup_datetime]
               WHEN dropoff_datetime IS NULL THEN ['dropoff_datetime', text.dropoff_datetime]
               WHEN trip_id IS NULL THEN ['trip_id', text.trip_id]
               WHEN passenger_count IS NULL THEN ['passenger_count', text.passenger_count]
               WHEN trip_distance IS NULL THEN ['trip_distance', text.trip_distance]
               WHEN fare_amount IS NULL THEN ['fare_amount', text.fare_amount]
               WHEN tip_amount IS NULL THEN ['tip_amount', text.tip_amount]
               WHEN total_amount IS NULL THEN ['total_amount', text.total_amount]
           END AS fault
    FROM ${typed_records}
)
SELECT file_id, line_no, line_text, fault[1] AS bad_field,
       if(fault[2] IS NULL, 'missing', 'invalid') AS reason
FROM judged
WHERE fault IS NOT NULL
