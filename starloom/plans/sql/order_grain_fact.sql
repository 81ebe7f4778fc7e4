WITH delivered AS (SELECT * FROM ${delivered_orders} WHERE order_id IS NOT NULL),
headers AS (
    SELECT order_id,
           min(customer_id) AS customer_id,
           min(order_purchase_timestamp) AS purchased_at,
           bool_or(is_late_delivery) AS is_late_delivery
    FROM delivered
    GROUP BY order_id
),
items AS (
    SELECT order_id, count(*) AS item_count, sum(price + freight_value) AS order_value
    FROM (SELECT DISTINCT order_id, item_no, product_id, price, freight_value FROM delivered)
    WHERE item_no IS NOT NULL
    GROUP BY order_id
),
payments AS (
    SELECT order_id, count(*) AS payment_count, sum(payment_value) AS paid_value
    FROM (SELECT DISTINCT order_id, payment_no, payment_type, payment_value FROM delivered)
    GROUP BY order_id
)
SELECT order_id, customer_id, purchased_at, coalesce(item_count, 0) AS item_count,
       payment_count, order_value, paid_value, is_late_delivery
FROM headers
LEFT JOIN items USING (order_id)
JOIN payments USING (order_id)
