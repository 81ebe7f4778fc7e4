WITH payments AS (
    SELECT DISTINCT order_id, payment_no, payment_type, payment_value,
           date_trunc('month', min(order_purchase_timestamp) OVER (PARTITION BY order_id))::DATE
               AS purchase_month
    FROM ${delivered_orders}
    WHERE order_id IS NOT NULL
)
SELECT purchase_month, payment_type,
       count(*) AS payment_count,
       count(DISTINCT order_id) AS order_count,
       sum(payment_value) AS paid_value,
       paid_value::DOUBLE / nullif(sum(paid_value) OVER (PARTITION BY purchase_month), 0)::DOUBLE
           AS paid_share
FROM payments
GROUP BY purchase_month, payment_type
