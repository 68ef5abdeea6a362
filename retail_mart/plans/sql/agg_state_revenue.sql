SELECT customer_state AS state, region, count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT order_id) AS total_orders, sum(price)::DECIMAL(20, 2) AS total_revenue,
       avg(delivery_days)::DECIMAL(30, 11)::DECIMAL(20, 1) AS avg_delivery_days
FROM fact_sales
LEFT JOIN dim_region ON customer_state = dim_region.state
GROUP BY ALL
