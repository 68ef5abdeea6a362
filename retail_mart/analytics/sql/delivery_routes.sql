SELECT seller_state, customer_state, count(*) AS total_items,
       count(DISTINCT order_id) AS total_orders, quantile_cont(delivery_days, 0.5) AS median_days,
       quantile_cont(delivery_days, 0.9) AS p90_days, avg(is_on_time::INT) AS on_time_share,
       avg(freight_value) AS avg_freight
FROM fact_sales
GROUP BY ALL
