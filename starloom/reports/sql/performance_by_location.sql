SELECT customer_state, customer_city, count(DISTINCT order_id) AS order_count,
       sum(total_order_value) AS revenue, avg(review_score) AS avg_review_score
FROM ${delivered_orders}
GROUP BY ALL
