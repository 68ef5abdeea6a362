SELECT order_id, customer_id, state AS customer_state, order_purchase_timestamp AS purchased_at,
       (epoch_us(order_delivered_customer_date) - epoch_us(purchased_at)) / 86400e6 AS delivery_days,
       order_delivered_customer_date <= order_estimated_delivery_date AS is_on_time
FROM orders_upsert
JOIN stg_customers USING (customer_id)
WHERE order_status = 'delivered' AND delivery_days IS NOT NULL AND is_on_time IS NOT NULL
