SELECT run_no, pickup_datetime::DATE AS pickup_date,
       count(*) AS row_count,
       min(trip_id) AS min_trip_id,
       max(trip_id) AS max_trip_id,
       sum(total_amount) AS control_total
FROM trip_extracts
WHERE passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0
GROUP BY ALL
