SELECT order_id, order_item_id, seller_id, purchased_at, price, delivery_days, false AS is_new
FROM fact_sales
UNION ALL
SELECT order_id, order_item_id, seller_id, purchased_at, price, delivery_days, true
FROM fact_after_updates
ANTI JOIN fact_sales USING (order_id, order_item_id)
