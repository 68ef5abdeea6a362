SELECT order_id, update_id, changed_at, order_status, order_delivered_customer_date,
       min(changed_at) OVER (PARTITION BY order_id) AS first_changed_at,
       count(DISTINCT update_id) OVER (PARTITION BY order_id) AS updates
FROM order_updates
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
