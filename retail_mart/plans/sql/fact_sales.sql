SELECT order_id, order_item_id, customer_id, product_id, seller_id, purchased_at::DATE AS time_id,
       customer_state, purchased_at, price, freight_value, total_value, delivery_days, is_on_time,
       coalesce(review_score, 0) AS review_score, payment_type, total_payment, max_installments,
       category AS category_en, seller_state
FROM (SELECT DISTINCT * EXCLUDE (seller_city) FROM stg_order_items)
JOIN (SELECT DISTINCT * EXCLUDE (customer_city) FROM stg_orders) USING (order_id)
LEFT JOIN stg_reviews USING (order_id)
LEFT JOIN stg_payments USING (order_id)
WHERE order_item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY product_id, seller_id, price, freight_value, customer_id, customer_state,
             purchased_at, delivery_days, is_on_time, category, seller_state
) = 1
