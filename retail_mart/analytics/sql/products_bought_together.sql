WITH members AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM raw_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
       a.baskets AS orders_a, b.baskets AS orders_b, shared_orders / orders_a AS confidence,
       shared_orders * (SELECT count(DISTINCT order_id) FROM members) / orders_a / orders_b AS lift
FROM members a
JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING shared_orders >= 2
