WITH deliveries AS (
    SELECT DISTINCT order_id, order_delivered_customer_date AS delivered_at
    FROM order_updates
    WHERE order_status = 'delivered' AND order_id IS NOT NULL AND delivered_at IS NOT NULL
), answers AS (
    SELECT DISTINCT order_id, review_answer_timestamp AS answered_at, review_score
    FROM raw_order_reviews
    WHERE review_score IS NOT NULL
)
SELECT d.order_id, delivered_at, answered_at, review_score
FROM deliveries d
LEFT JOIN answers a
    ON a.order_id = d.order_id
    AND answered_at BETWEEN delivered_at AND delivered_at + INTERVAL 168 HOURS
