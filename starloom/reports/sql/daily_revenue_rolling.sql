WITH days AS (
    SELECT pickup_datetime::DATE AS pickup_date, coalesce(sum(total_amount), 0) AS total_revenue
    FROM ${clean_trips}
    WHERE pickup_datetime IS NOT NULL
    GROUP BY 1
)
SELECT *,
       sum(total_revenue) OVER (ORDER BY pickup_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
       sum(total_revenue) OVER (PARTITION BY date_trunc('month', pickup_date) ORDER BY pickup_date)
           AS month_to_date,
       (SELECT total_revenue FROM days WHERE pickup_date = this.pickup_date - 7)
           AS revenue_week_before
FROM days AS this
