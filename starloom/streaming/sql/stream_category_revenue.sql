WITH items AS (
    SELECT DISTINCT order_id, item_no, product_id, product_category_name_english,
                    order_purchase_timestamp, price, freight_value
    FROM ${delivered_orders}
)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       product_category_name_english, count(*) AS item_count, sum(price + freight_value) AS revenue
FROM items
GROUP BY ALL
