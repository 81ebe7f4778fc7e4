WITH months AS (
    SELECT year(order_purchase_timestamp)::INTEGER AS year,
           month(order_purchase_timestamp)::INTEGER AS month,
           count(DISTINCT order_id) AS order_count,
           sum(total_order_value) AS revenue
    FROM ${delivered_orders}
    GROUP BY ALL
)
SELECT this.*, (this.revenue - earlier.revenue) / nullif(earlier.revenue, 0) AS revenue_growth
FROM months AS this
LEFT JOIN months AS earlier ON 12 * earlier.year + earlier.month + 1 = 12 * this.year + this.month
