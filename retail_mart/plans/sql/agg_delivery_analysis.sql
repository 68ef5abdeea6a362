SELECT customer_state AS state,
       avg(delivery_days)::DECIMAL(30, 11)::DECIMAL(20, 1) AS avg_delivery_days,
       min(delivery_days)::DECIMAL(30, 11)::DECIMAL(20, 1) AS min_delivery_days,
       max(delivery_days)::DECIMAL(30, 11)::DECIMAL(20, 1) AS max_delivery_days,
       median(delivery_days)::DECIMAL(30, 11)::DECIMAL(20, 1) AS median_delivery_days,
       avg(100 * is_on_time::INT)::DECIMAL(30, 11)::DECIMAL(20, 1) AS on_time_pct,
       count(DISTINCT order_id) AS total_orders
FROM fact_sales
GROUP BY ALL
