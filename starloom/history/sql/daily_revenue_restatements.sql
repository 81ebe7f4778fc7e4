WITH published AS (
    SELECT run_no, pickup_datetime::DATE AS pickup_date, count(*) AS trips,
           coalesce(sum(total_amount), 0) AS revenue
    FROM trip_extracts
    WHERE passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0
    GROUP BY ALL
)
SELECT next_run AS run_no, earlier.pickup_date,
       earlier.trips AS old_trips, coalesce(later.trips, 0) AS new_trips,
       earlier.revenue AS old_revenue, coalesce(later.revenue, 0) AS new_revenue
FROM published AS earlier
JOIN ${extract_runs} AS runs USING (run_no)
LEFT JOIN published AS later
    ON later.run_no = next_run AND later.pickup_date IS NOT DISTINCT FROM earlier.pickup_date
WHERE next_run IS NOT NULL AND (old_trips <> new_trips OR old_revenue <> new_revenue)
