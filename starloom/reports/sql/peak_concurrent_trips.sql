WITH steps AS (
    SELECT unnest([pickup_datetime, dropoff_datetime]) AS instant, unnest([1, -1]) AS step
    FROM ${clean_trips}
    WHERE dropoff_datetime > pickup_datetime
),
levels AS (SELECT *, sum(step) OVER (ORDER BY instant) AS under_way FROM steps)
SELECT instant::DATE AS pickup_date, max(under_way)::BIGINT AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
WHERE step = 1
GROUP BY 1
