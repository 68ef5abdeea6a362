WITH records(table_name, key, content) AS (
    SELECT 'raw_orders', order_id, to_json(t) FROM raw_orders t
    UNION ALL SELECT 'raw_order_items', order_item_id || '/' || order_id, to_json(t)
    FROM raw_order_items t
    UNION ALL SELECT 'raw_customers', customer_id, to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_products', product_id, to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_sellers', seller_id, to_json(t) FROM raw_sellers t
    UNION ALL SELECT 'raw_order_reviews', review_id, to_json(t) FROM raw_order_reviews t
    UNION ALL SELECT 'raw_order_payments', payment_sequential || '/' || order_id, to_json(t)
    FROM raw_order_payments t
    UNION ALL SELECT 'raw_category_translation', product_category_name, to_json(t)
    FROM raw_category_translation t
), keys AS (
    SELECT table_name, key, count(*) AS n, count(DISTINCT content) AS variants
    FROM records GROUP BY ALL
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
       count(key) FILTER (n > 1) AS repeated_keys,
       count(key) FILTER (variants > 1) AS conflicting_keys,
       total_rows - null_key_rows - count(key) AS surplus_rows
FROM unnest([
    'raw_orders', 'raw_order_items', 'raw_customers', 'raw_products', 'raw_sellers',
    'raw_order_reviews', 'raw_order_payments', 'raw_category_translation'
]) AS names(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
