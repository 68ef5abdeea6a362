-- The fact after a full rebuild on the updated orders, without the columns no update can change.
SELECT order_id, order_item_id, customer_id, seller_id, purchased_at::DATE AS time_id,
       customer_state, purchased_at, price, freight_value, total_value, delivery_days, is_on_time,
       coalesce(review_score, 0) AS review_score
FROM (SELECT DISTINCT * EXCLUDE (category, seller_city, seller_state) FROM stg_order_items)
JOIN (SELECT DISTINCT * FROM staged_orders_after_updates) USING (order_id)
LEFT JOIN stg_reviews USING (order_id)
WHERE order_item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY product_id, seller_id, price, freight_value, customer_id, customer_state,
             purchased_at, delivery_days, is_on_time
) = 1
