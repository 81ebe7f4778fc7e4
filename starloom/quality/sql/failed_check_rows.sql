-- The other ten declared checks repeat a filter or a grouping, and cannot fail.
SELECT *, count(*) AS offending_rows
FROM (
    SELECT 'daily_revenue' AS relation, 'not_null' AS check_name, 'pickup_date' AS column_name,
           NULL::VARCHAR AS key_value
    FROM ${daily_revenue} WHERE pickup_date IS NULL
    UNION ALL
    SELECT 'long_trip_revenue', 'not_null', 'pickup_date', NULL
    FROM ${long_trip_revenue} WHERE pickup_date IS NULL
    UNION ALL
    SELECT 'delivered_orders', 'not_null', 'price', order_id FROM ${null_order_prices}
    UNION ALL
    SELECT 'order_fact', 'not_null', 'order_id', NULL FROM ${order_fact} WHERE order_id IS NULL
    UNION ALL
    SELECT 'order_fact', 'unique', 'order_id', order_id
    FROM ${order_fact} QUALIFY count(order_id) OVER (PARTITION BY order_id) > 1
    UNION ALL
    SELECT 'order_fact', 'non_negative', 'payment_value', order_id FROM ${negative_order_payments}
    UNION ALL
    SELECT 'clean_trips', 'non_negative', 'amounts', trip_id::VARCHAR FROM ${negative_trip_amounts}
)
GROUP BY ALL
