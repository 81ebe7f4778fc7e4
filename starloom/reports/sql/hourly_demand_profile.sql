SELECT dayofweek(pickup_datetime)::INTEGER AS day_of_week,
       hour(pickup_datetime)::INTEGER AS pickup_hour,
       count(*) AS total_trips,
       sum(passenger_count)::BIGINT AS passengers,
       sum(tip_amount) / sum(fare_amount) FILTER (tip_amount IS NOT NULL) AS tip_rate,
       60 * sum(trip_distance) FILTER (trip_duration_min > 0)
           / sum(trip_duration_min) FILTER (trip_duration_min > 0) AS avg_mph
FROM ${clean_trips}
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
