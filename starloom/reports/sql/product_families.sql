WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS a, unnest([product_b, product_a]) AS b
    FROM ${products_bought_together}
    WHERE 50 * shared_orders >= orders_a AND 50 * shared_orders >= orders_b
),
reachable AS (
    SELECT product_id AS a, product_id AS b
    FROM ${delivered_orders}
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    UNION
    SELECT reachable.a, links.b FROM reachable JOIN links ON links.a = reachable.b
)
SELECT a AS product_id, min(b) AS family_id, count(*) AS family_size FROM reachable GROUP BY a
