WITH memberships AS (
    SELECT total_amount,
           time_bucket(INTERVAL 15 MINUTES, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM ${clean_trips}
    WHERE pickup_datetime IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS total_trips,
       sum(total_amount) AS total_revenue
FROM memberships
GROUP BY window_start
