WITH deliveries AS (
    SELECT order_id, (epoch_us(delivered_at) - epoch_us(estimated_delivery_at)) / 3600e6 AS hours_late
    FROM stg_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivered_at, estimated_delivery_at) = 1
)
SELECT CASE WHEN hours_late <= 0 THEN 'on_time' WHEN hours_late <= 72 THEN 'late_to_3_days'
            WHEN hours_late <= 168 THEN 'late_to_7_days' ELSE 'late_over_7_days' END AS band,
       count(*) AS total_orders, count(review_score) AS reviewed_orders,
       avg(review_score) AS avg_review_score, avg((review_score <= 2)::INT) AS low_score_share
FROM deliveries d
LEFT JOIN stg_reviews r ON r.order_id = d.order_id AND review_score <> 0
GROUP BY band
