SELECT order_id, customer_id, order_status,
       order_purchase_timestamp AS purchased_at, order_approved_at AS approved_at,
       order_delivered_customer_date AS delivered_at,
       order_estimated_delivery_date AS estimated_delivery_at,
       (epoch_us(delivered_at) - epoch_us(purchased_at)) / 86400e6 AS delivery_days,
       delivered_at <= estimated_delivery_at AS is_on_time,
       city AS customer_city, state AS customer_state
FROM raw_orders
JOIN stg_customers USING (customer_id)
WHERE order_status = 'delivered' AND delivery_days IS NOT NULL AND is_on_time IS NOT NULL
