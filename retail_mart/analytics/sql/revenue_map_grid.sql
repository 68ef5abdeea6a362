SELECT floor(lat)::INT AS cell_lat, floor(lng)::INT AS cell_lng, count(*) AS total_items,
       count(DISTINCT customer_id) AS total_customers,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue, avg(delivery_days) AS avg_delivery_days
FROM fact_sales
LEFT JOIN customer_positions USING (customer_id)
GROUP BY ALL
