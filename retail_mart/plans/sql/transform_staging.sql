SELECT 'stg_customers' AS table_name, count(*) AS row_count,
       count(DISTINCT customer_id) AS distinct_ids, NULL::DECIMAL(20, 2) AS amount
FROM stg_customers
UNION ALL SELECT 'stg_sellers', count(*), count(DISTINCT seller_id), NULL FROM stg_sellers
UNION ALL SELECT 'stg_products', count(*), count(DISTINCT product_id), NULL FROM stg_products
UNION ALL SELECT 'stg_orders', count(*), count(DISTINCT order_id), NULL FROM stg_orders
UNION ALL SELECT 'stg_reviews', count(*), count(DISTINCT order_id), NULL FROM stg_reviews
UNION ALL SELECT 'stg_order_items', count(*), count(DISTINCT order_id),
                 sum(total_value)::DECIMAL(20, 2) FROM stg_order_items
UNION ALL SELECT 'stg_payments', count(*), count(DISTINCT order_id),
                 sum(total_payment)::DECIMAL(20, 2) FROM stg_payments
