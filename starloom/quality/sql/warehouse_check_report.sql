WITH clean AS (SELECT * FROM ${clean_trips}),
delivered AS (SELECT * FROM ${delivered_orders}),
fact AS (SELECT * FROM ${order_fact}),
key_counts AS (
    SELECT 'clean_trips' AS relation, trip_id IS NULL AS is_null, count(*) AS n
    FROM clean GROUP BY trip_id
    UNION ALL
    SELECT 'incremental_trip_fact', trip_id IS NULL, count(*) FROM clean GROUP BY trip_id
    UNION ALL
    SELECT 'daily_revenue', pickup_date IS NULL, count(*) FROM ${daily_revenue} GROUP BY pickup_date
    UNION ALL
    SELECT 'long_trip_revenue', pickup_date IS NULL, count(*)
    FROM ${long_trip_revenue} GROUP BY pickup_date
    UNION ALL
    SELECT 'order_fact', order_id IS NULL, count(*) FROM fact GROUP BY order_id
),
keys AS (
    SELECT relation, column_name,
           count(*) FILTER (n > 1 AND NOT is_null) AS repeated,
           coalesce(sum(n) FILTER (is_null), 0)::BIGINT AS missing
    FROM (
        VALUES ('clean_trips', 'trip_id'), ('incremental_trip_fact', 'trip_id'),
               ('daily_revenue', 'pickup_date'), ('long_trip_revenue', 'pickup_date'),
               ('order_fact', 'order_id')
    ) AS declared (relation, column_name)
    LEFT JOIN key_counts USING (relation)
    GROUP BY ALL
),
results AS (
    SELECT relation, 'unique' AS check_name, column_name, repeated AS failures FROM keys
    UNION ALL
    SELECT relation, 'not_null', column_name, missing FROM keys
    UNION ALL
    SELECT 'clean_trips', 'not_null', 'passenger_count', count(*) - count(passenger_count)
    FROM clean
    UNION ALL
    SELECT 'clean_trips', 'not_null', 'trip_distance', count(*) - count(trip_distance) FROM clean
    UNION ALL
    SELECT 'clean_trips', 'not_null', 'fare_amount', count(*) - count(fare_amount) FROM clean
    UNION ALL
    SELECT 'delivered_orders', 'not_null', 'payment_value', count(*) - count(payment_value)
    FROM delivered
    UNION ALL
    SELECT 'delivered_orders', 'not_null', 'price', count(*) - count(price) FROM delivered
    UNION ALL
    SELECT 'clean_trips', 'non_negative', 'amounts', count(*) FROM ${negative_trip_amounts}
    UNION ALL
    SELECT 'order_fact', 'non_negative', 'payment_value', count(*) FROM fact WHERE payment_value < 0
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
