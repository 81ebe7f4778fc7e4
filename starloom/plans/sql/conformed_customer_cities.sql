WITH spellings AS (
    SELECT customer_state, customer_city,
           nullif(trim(regexp_replace(lower(strip_accents(customer_city)), ' +', ' ', 'g'), ' '), '')
               AS city_key,
           count(DISTINCT order_id) AS order_count
    FROM ${delivered_orders}
    WHERE customer_city IS NOT NULL
    GROUP BY ALL
)
SELECT customer_state, customer_city, city_key,
       if(city_key IS NULL, NULL, first(customer_city) OVER city) AS canonical_city,
       order_count
FROM spellings
WINDOW city AS (PARTITION BY customer_state, city_key ORDER BY order_count DESC, customer_city)
