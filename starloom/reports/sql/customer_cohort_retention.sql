WITH purchases AS (
    SELECT customer_id,
           date_trunc('month', order_purchase_timestamp)::DATE AS month,
           min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM ${delivered_orders}
    WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
active AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS active_customers
    FROM purchases
    GROUP BY ALL
)
SELECT *,
       first(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_since)
           AS cohort_size,
       active_customers / cohort_size AS retention
FROM active
