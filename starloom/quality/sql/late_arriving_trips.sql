WITH lags AS (
    SELECT loaded_at::DATE AS load_date, pickup_datetime::DATE AS pickup_date,
           loaded_at::DATE - pickup_datetime::DATE AS days
    FROM raw_trips
)
SELECT load_date,
       count(*) AS total_trips,
       count(*) FILTER (days > 1) AS late_trips,
       count(*) FILTER (days < 0) AS future_trips,
       count(DISTINCT pickup_date) FILTER (days > 1) AS reopened_dates,
       max(days)::INTEGER AS max_lag_days
FROM lags
WHERE days IS NOT NULL
GROUP BY load_date
