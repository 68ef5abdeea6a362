WITH cells AS (
    SELECT 'dim_customer' AS table_name, * FROM dim_customer UNPIVOT (value FOR column_name IN (*))
    UNION ALL
    SELECT 'dim_seller', * FROM dim_seller UNPIVOT (value FOR column_name IN (*))
    UNION ALL
    SELECT 'dim_product', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_product) UNPIVOT (value FOR column_name IN (*))
    UNION ALL
    SELECT 'fact_sales', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_sales) UNPIVOT (value FOR column_name IN (*))
), sizes(table_name, column_name, characters) AS (
    VALUES
    ('dim_customer', 'customer_id', 32), ('dim_customer', 'city', 100),
    ('dim_customer', 'state', 2), ('dim_customer', 'zip_code_prefix', 10),
    ('dim_seller', 'seller_id', 32), ('dim_seller', 'city', 100), ('dim_seller', 'state', 2),
    ('dim_product', 'product_id', 32), ('dim_product', 'category_pt', 100),
    ('dim_product', 'category_en', 100),
    ('fact_sales', 'order_id', 32), ('fact_sales', 'customer_id', 32),
    ('fact_sales', 'product_id', 32), ('fact_sales', 'seller_id', 32),
    ('fact_sales', 'customer_state', 2), ('fact_sales', 'seller_state', 2),
    ('fact_sales', 'payment_type', 50), ('fact_sales', 'category_en', 100),
    ('fact_sales', 'total_value', NULL), ('fact_sales', 'total_payment', NULL)
)
SELECT table_name, column_name, count(value) AS checked_rows,
       count(*) FILTER (
           if(characters IS NULL, abs(try_cast(value AS DECIMAL(20, 2))) > 99999999.99,
              length(rtrim(value, ' ')) > characters)
       ) AS violating_rows,
       if(violating_rows = 0, 'PASS', 'FAIL') AS status
FROM sizes
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
