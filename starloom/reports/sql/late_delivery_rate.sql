WITH delivered AS (SELECT *, is_late_delivery AS late FROM ${delivered_orders}),
counted AS (
    SELECT 'all' AS breakdown, NULL AS group_value, count(late) AS known_rows,
           count(*) FILTER (late) AS late_rows
    FROM delivered
    UNION ALL
    SELECT 'state', customer_state, count(late), count(*) FILTER (late) FROM delivered GROUP BY 2
    UNION ALL
    SELECT 'category', product_category_name_english, count(late), count(*) FILTER (late)
    FROM delivered GROUP BY 2
    UNION ALL
    SELECT 'month', strftime(order_purchase_timestamp, '%Y-%m'), count(late), count(*) FILTER (late)
    FROM delivered GROUP BY 2
)
SELECT *, late_rows / nullif(known_rows, 0) AS late_rate FROM counted
