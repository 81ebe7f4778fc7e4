WITH judged AS (
    SELECT *, (passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0) IS TRUE AS clean
    FROM raw_trips
)
SELECT loaded_at::DATE AS load_date,
       count(*) AS raw_rows,
       count(*) FILTER (coalesce(passenger_count, 0) <= 0) AS bad_passengers,
       count(*) FILTER (coalesce(trip_distance, 0) <= 0) AS bad_distance,
       count(*) FILTER (coalesce(fare_amount, 0) <= 0) AS bad_fare,
       count(*) FILTER (clean) AS clean_rows,
       count(*) FILTER (clean AND trip_distance > 1 AND fare_amount > 5) AS strict_rows,
       count(*) FILTER (clean AND trip_distance > 10) AS long_rows,
       coalesce(sum(total_amount) FILTER (NOT clean), 0) AS dropped_amount
FROM judged
GROUP BY 1
