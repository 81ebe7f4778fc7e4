WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders
    FROM (SELECT DISTINCT order_id, product_id FROM ${delivered_orders})
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
       a.product_orders AS orders_a, b.product_orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM entries) / (orders_a * orders_b) AS lift
FROM entries AS a
JOIN entries AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING count(*) >= 2
