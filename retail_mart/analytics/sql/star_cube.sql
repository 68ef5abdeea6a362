SELECT grouping(t.year, c.state, s.state, p.category_en)::INT AS rolled_up,
       t.year, c.state AS customer_state, s.state AS seller_state, p.category_en AS category,
       count(*) AS total_items, count(DISTINCT order_id) AS total_orders,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM fact_sales
JOIN dim_time t USING (time_id)
JOIN dim_customer c USING (customer_id)
JOIN dim_seller s USING (seller_id)
JOIN dim_product p USING (product_id)
GROUP BY CUBE (t.year, c.state, s.state, p.category_en)
HAVING count(*) > 0
