WITH products AS (
    SELECT product_category_name_english, product_id, sum(total_order_value) AS revenue
    FROM ${delivered_orders}
    WHERE product_id IS NOT NULL AND total_order_value IS NOT NULL
    GROUP BY ALL
)
SELECT product_category_name_english,
       (row_number() OVER (category ORDER BY revenue DESC, product_id))::INTEGER AS product_rank,
       product_id, revenue,
       revenue / nullif(sum(revenue) OVER category, 0) AS revenue_share
FROM products
WINDOW category AS (PARTITION BY product_category_name_english)
QUALIFY product_rank <= 10
