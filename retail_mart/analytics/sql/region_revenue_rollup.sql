SELECT ['state', 'region', NULL, 'total'][grouping(region, customer_state) + 1] AS level,
       region, customer_state AS state, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT seller_id) AS total_sellers, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
       revenue / (SELECT nullif(sum(price), 0) FROM fact_sales) AS share
FROM fact_sales
LEFT JOIN dim_region ON customer_state = dim_region.state
GROUP BY ROLLUP (region, customer_state)
HAVING count(*) > 0
