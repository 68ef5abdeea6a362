WITH gaps(order_id, rule_name, micros) AS (
    SELECT order_id, 'approved_before_purchase',
           epoch_us(order_purchase_timestamp) - epoch_us(order_approved_at) FROM raw_orders
    UNION ALL SELECT order_id, 'shipped_before_approval',
           epoch_us(order_approved_at) - epoch_us(order_delivered_carrier_date) FROM raw_orders
    UNION ALL SELECT order_id, 'delivered_before_shipping',
           epoch_us(order_delivered_carrier_date) - epoch_us(order_delivered_customer_date)
    FROM raw_orders
    UNION ALL SELECT order_id, 'delivered_before_purchase',
           epoch_us(order_purchase_timestamp) - epoch_us(order_delivered_customer_date)
    FROM raw_orders
), breaches AS (
    SELECT * FROM gaps WHERE micros > 0
    UNION ALL
    SELECT order_id, 'missing_time', NULL
    FROM raw_orders
    WHERE order_status = 'delivered'
      AND (order_purchase_timestamp IS NULL OR order_delivered_customer_date IS NULL
           OR order_estimated_delivery_date IS NULL)
)
SELECT order_id, rule_name, count(*) AS row_count, max(micros) // 1000000 AS worst_gap_seconds
FROM breaches
WHERE order_id IS NOT NULL
GROUP BY ALL
