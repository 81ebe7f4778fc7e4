WITH customers AS (
    SELECT customer_id, count(DISTINCT order_id) AS order_count,
           coalesce(sum(total_order_value), 0) AS revenue,
           max(order_purchase_timestamp) AS last_purchase_at
    FROM ${delivered_orders}
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *, row_number() OVER ranking AS revenue_rank,
       sum(revenue) OVER ranking / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM customers
WINDOW ranking AS (ORDER BY revenue DESC, customer_id)
