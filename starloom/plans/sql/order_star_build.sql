SELECT 'delivered_orders' AS relation, 'view' AS kind, count(*) AS row_count,
       count(DISTINCT order_id) AS distinct_keys, sum(payment_value) AS control_total
FROM ${delivered_orders}
UNION ALL
SELECT 'customer_dimension', 'table', count(*), count(DISTINCT customer_id), NULL
FROM ${customer_dimension}
UNION ALL
SELECT 'product_dimension', 'table', count(*), count(DISTINCT product_id), NULL
FROM ${product_dimension}
UNION ALL
SELECT 'order_date_dimension', 'table', count(*), count(DISTINCT full_date), NULL
FROM ${order_date_dimension}
UNION ALL
SELECT 'order_fact', 'table', count(*), count(DISTINCT order_id), sum(payment_value)
FROM ${order_fact}
