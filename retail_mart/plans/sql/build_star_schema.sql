SELECT 'fact_sales' AS table_name, count(*) AS row_count, NULL::BIGINT AS fact_rows_matched
FROM fact_sales
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer), count(*)
FROM fact_sales JOIN dim_customer USING (customer_id)
UNION ALL SELECT 'dim_seller', (SELECT count(*) FROM dim_seller), count(*)
FROM fact_sales JOIN dim_seller USING (seller_id)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product), count(*)
FROM fact_sales JOIN dim_product USING (product_id)
UNION ALL SELECT 'dim_time', (SELECT count(*) FROM dim_time), count(*)
FROM fact_sales JOIN dim_time USING (time_id)
UNION ALL SELECT 'dim_region', (SELECT count(*) FROM dim_region), count(*)
FROM fact_sales JOIN dim_region ON customer_state = state
