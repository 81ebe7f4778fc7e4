WITH fact AS (SELECT * FROM ${order_fact})
SELECT 'trip_fact' AS relation, 'date_id' AS column_name, count(*) AS fact_rows,
       count(*) - count(date_id) AS null_rows,
       count(date_id) - count(*) FILTER (date_id IN (SELECT date_id FROM ${trip_date_dimension}))
           AS orphan_rows
FROM ${trip_fact}
UNION ALL
SELECT 'order_fact', 'customer_id', count(*), count(*) - count(customer_id),
       count(customer_id)
           - count(*) FILTER (customer_id IN (SELECT customer_id FROM ${customer_dimension}))
FROM fact
UNION ALL
SELECT 'order_fact', 'product_id', count(*), count(*) - count(product_id),
       count(product_id)
           - count(*) FILTER (product_id IN (SELECT product_id FROM ${product_dimension}))
FROM fact
UNION ALL
SELECT 'order_fact', 'date_id', count(*), count(*) - count(date_id),
       count(date_id) - count(*) FILTER (date_id IN (SELECT date_id FROM ${order_date_dimension}))
FROM fact
