WITH runs AS (SELECT * FROM ${extract_runs}),
numbered AS (
    SELECT * EXCLUDE (loaded_at, next_run, position),
           position - row_number() OVER (
               PARTITION BY trip_id, pickup_datetime, dropoff_datetime, passenger_count,
                            trip_distance, fare_amount, tip_amount, total_amount, trip_duration_min
               ORDER BY run_no
           ) AS stretch
    FROM trip_extracts
    JOIN runs USING (run_no)
),
stretches AS (
    SELECT * EXCLUDE (run_no), min(run_no) AS from_run, max(run_no) AS last_run
    FROM numbered
    GROUP BY ALL
)
SELECT stretches.* EXCLUDE (stretch, last_run),
       next_run AS to_run,
       CASE
           WHEN successor.trip_id IS NOT NULL THEN 'changed'
           WHEN next_run IS NOT NULL THEN 'deleted'
       END AS end_reason
FROM stretches
JOIN runs ON runs.run_no = last_run
LEFT JOIN trip_extracts AS successor
    ON successor.trip_id = stretches.trip_id AND successor.run_no = next_run
