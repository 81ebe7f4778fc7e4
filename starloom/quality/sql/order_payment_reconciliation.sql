WITH due AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS amount
    FROM (
        SELECT DISTINCT order_id, item_no, product_id, price, freight_value FROM ${delivered_orders}
    )
    WHERE item_no IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, coalesce(amount, 0) AS due_value, paid_value, paid_value - due_value AS difference
FROM ${order_grain_fact} AS paid
LEFT JOIN due USING (order_id)
WHERE difference <> 0
