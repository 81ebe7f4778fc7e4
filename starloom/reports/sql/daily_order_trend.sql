SELECT order_purchase_timestamp::DATE AS full_date,
       coalesce(isodow(order_purchase_timestamp) >= 6, false) AS is_weekend,
       count(DISTINCT order_id) AS order_count,
       sum(total_order_value) AS revenue
FROM ${delivered_orders}
GROUP BY ALL
