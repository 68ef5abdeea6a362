SELECT order_id, min(order_purchase_timestamp) AS purchased_at, min(order_approved_at) AS approved_at,
       min(order_delivered_carrier_date) AS shipped_at,
       min(order_delivered_customer_date) AS delivered_at,
       min(order_estimated_delivery_date) AS promised_at,
       count(*) FILTER (order_status IN ('canceled', 'unavailable')) > 0 AS is_canceled
FROM raw_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
