WITH settled AS (
    SELECT * FROM stg_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY customer_id, customer_state, purchased_at, delivered_at, estimated_delivery_at
    ) = 1
)
SELECT customer_state AS state, count(*) AS total_orders,
       avg((epoch_us(estimated_delivery_at) - epoch_us(purchased_at)) / 86400e6) AS avg_promised_days,
       avg(delivery_days) AS avg_delivery_days, avg(is_on_time::INT) AS on_time_share,
       quantile_cont(delivery_days, 0.95) AS safe_promise_days
FROM settled
GROUP BY ALL
