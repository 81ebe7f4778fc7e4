WITH sightings AS (
    SELECT customer_id, customer_state, customer_city, order_purchase_timestamp AS valid_from
    FROM ${delivered_orders}
    WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, order_purchase_timestamp
        ORDER BY customer_state NULLS LAST, customer_city NULLS LAST
    ) = 1
),
moves AS (
    SELECT * FROM sightings
    QUALIFY [customer_state, customer_city] IS DISTINCT FROM
        lag([customer_state, customer_city]) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, (row_number() OVER timeline)::INTEGER AS version_no, customer_state,
       customer_city, valid_from, lead(valid_from) OVER timeline AS valid_to
FROM moves
WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from)
