SELECT loaded_at::DATE AS load_date,
       CASE
           WHEN (passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0) IS NOT TRUE
               THEN 'invalid'
           WHEN least(tip_amount, total_amount) < 0 THEN 'negative_amount'
           WHEN pickup_datetime IS NULL THEN 'null_pickup'
           ELSE 'accepted'
       END AS outcome,
       count(*) AS total_trips
FROM raw_trips
GROUP BY ALL
