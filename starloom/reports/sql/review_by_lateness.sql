WITH reviews AS (
    SELECT DISTINCT product_category_name_english, order_id, review_score, is_late_delivery AS late
    FROM ${delivered_orders}
    WHERE order_id IS NOT NULL AND review_score IS NOT NULL AND is_late_delivery IS NOT NULL
)
SELECT product_category_name_english,
       count(*) FILTER (late) AS late_reviews,
       count(*) FILTER (NOT late) AS on_time_reviews,
       avg(review_score) FILTER (late) AS late_score,
       avg(review_score) FILTER (NOT late) AS on_time_score
FROM reviews
GROUP BY ALL
