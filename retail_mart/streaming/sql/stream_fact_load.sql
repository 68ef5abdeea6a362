SELECT seller_id, date_trunc('month', time_id)::DATE AS month, count(*) AS total_items,
       count(DISTINCT order_id) AS total_orders, sum(price)::DECIMAL(20, 2) AS revenue
FROM fact_sales
GROUP BY ALL
