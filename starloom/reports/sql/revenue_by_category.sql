SELECT product_category_name_english, count(DISTINCT order_id) AS order_count,
       sum(total_order_value) AS revenue
FROM ${delivered_orders}
GROUP BY ALL
