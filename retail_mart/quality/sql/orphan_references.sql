WITH links(child_table, child_column, children, parents) AS (
    VALUES
    ('raw_orders', 'customer_id',
     ARRAY(SELECT customer_id FROM raw_orders), ARRAY(SELECT customer_id FROM raw_customers)),
    ('raw_order_items', 'order_id',
     ARRAY(SELECT order_id FROM raw_order_items), ARRAY(SELECT order_id FROM raw_orders)),
    ('raw_order_items', 'product_id',
     ARRAY(SELECT product_id FROM raw_order_items), ARRAY(SELECT product_id FROM raw_products)),
    ('raw_order_items', 'seller_id',
     ARRAY(SELECT seller_id FROM raw_order_items), ARRAY(SELECT seller_id FROM raw_sellers)),
    ('raw_order_reviews', 'order_id',
     ARRAY(SELECT order_id FROM raw_order_reviews), ARRAY(SELECT order_id FROM raw_orders)),
    ('raw_order_payments', 'order_id',
     ARRAY(SELECT order_id FROM raw_order_payments), ARRAY(SELECT order_id FROM raw_orders)),
    ('raw_products', 'product_category_name',
     ARRAY(SELECT product_category_name FROM raw_products),
     ARRAY(SELECT product_category_name FROM raw_category_translation))
), child AS (
    SELECT child_table || child_column AS link, unnest(children) AS value FROM links
), parent AS (
    SELECT child_table || child_column AS link, unnest(parents) AS value FROM links
), orphan AS (
    SELECT * FROM child ANTI JOIN parent USING (link, value)
), unused AS (
    SELECT * FROM parent ANTI JOIN child USING (link, value)
)
SELECT child_table, child_column,
       (SELECT count(*) - count(value) FROM child WHERE link = child_table || child_column) AS null_rows,
       (SELECT count(value) FROM orphan WHERE link = child_table || child_column) AS orphan_rows,
       (SELECT count(DISTINCT value) FROM orphan WHERE link = child_table || child_column) AS orphan_keys,
       (SELECT count(DISTINCT value) FROM unused WHERE link = child_table || child_column)
           AS unused_parent_keys
FROM links
