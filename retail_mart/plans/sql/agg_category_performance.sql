SELECT category_en AS category, count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
       sum(price)::DECIMAL(20, 2) AS revenue,
       (avg(review_score) FILTER (review_score <> 0))::DECIMAL(30, 11)::DECIMAL(20, 2) AS avg_review_score,
       avg(delivery_days)::DECIMAL(30, 11)::DECIMAL(20, 1) AS avg_delivery_days
FROM fact_sales
GROUP BY ALL
