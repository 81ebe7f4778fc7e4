SELECT grouping(customer_state, product_category_name_english, year)::INTEGER AS rolled_up,
       customer_state, product_category_name_english, year,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       sum(total_order_value) AS revenue
FROM (SELECT *, year(order_purchase_timestamp)::INTEGER AS year FROM ${delivered_orders})
GROUP BY CUBE (customer_state, product_category_name_english, year)
HAVING count(*) > 0
