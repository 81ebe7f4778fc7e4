WITH amounts AS (
    SELECT order_purchase_timestamp AS purchased_at, total_order_value, NULL AS order_value
    FROM ${delivered_orders}
    WHERE order_id IS NOT NULL
    UNION ALL
    SELECT purchased_at, NULL, order_value FROM ${order_grain_fact}
)
SELECT date_trunc('month', purchased_at)::DATE AS purchase_month,
       coalesce(sum(total_order_value), 0) AS row_revenue,
       coalesce(sum(order_value), 0) AS item_revenue,
       (row_revenue - item_revenue) / nullif(item_revenue, 0) AS inflation
FROM amounts
GROUP BY 1
