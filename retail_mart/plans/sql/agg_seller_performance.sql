SELECT seller_id, seller_state, count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
       sum(price)::DECIMAL(20, 2) AS total_revenue,
       (avg(review_score) FILTER (review_score <> 0))::DECIMAL(30, 11)::DECIMAL(20, 2) AS avg_review_score,
       avg(delivery_days)::DECIMAL(30, 11)::DECIMAL(20, 1) AS avg_delivery_days,
       avg(100 * is_on_time::INT)::DECIMAL(30, 11)::DECIMAL(20, 1) AS on_time_pct
FROM fact_sales
GROUP BY ALL
