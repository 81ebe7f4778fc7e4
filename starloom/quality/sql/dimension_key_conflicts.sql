SELECT 'customer' AS dimension, customer_id AS key_value,
       count(DISTINCT [customer_city, customer_state]) AS variants, count(*) AS delivered_rows
FROM ${delivered_orders}
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING variants > 1
UNION ALL
SELECT 'product', product_id, count(DISTINCT [product_category_name_english]) AS variants, count(*)
FROM ${delivered_orders}
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING variants > 1
