WITH dated AS (
    SELECT *, year(pickup_datetime)::INTEGER AS year, month(pickup_datetime)::INTEGER AS month,
           isodow(pickup_datetime) >= 6 AS is_weekend
    FROM ${clean_trips}
)
SELECT CASE grouping(year, month, is_weekend)
           WHEN 0 THEN 'day_type' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all'
       END AS grain,
       year, month, is_weekend,
       count(*) AS total_trips,
       sum(total_amount) AS total_revenue,
       median(fare_amount::DOUBLE) AS median_fare
FROM dated
GROUP BY ROLLUP (year, month, is_weekend)
HAVING count(*) > 0
