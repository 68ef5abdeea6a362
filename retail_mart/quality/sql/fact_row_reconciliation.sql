WITH judged AS (
    SELECT *, CASE
        WHEN order_id IS NULL OR order_item_id IS NULL THEN 'null_key'
        WHEN NOT EXISTS (FROM raw_products WHERE product_id = i.product_id) THEN 'unknown_product'
        WHEN NOT EXISTS (FROM raw_sellers WHERE seller_id = i.seller_id) THEN 'unknown_seller'
        WHEN NOT EXISTS (FROM raw_orders WHERE order_id = i.order_id) THEN 'unknown_order'
        WHEN NOT EXISTS (FROM raw_orders WHERE order_id = i.order_id AND order_status = 'delivered')
            THEN 'not_delivered'
        WHEN NOT EXISTS (FROM stg_orders WHERE order_id = i.order_id) THEN 'incomplete_order'
    END AS lost
    FROM raw_order_items i
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY lost, order_id, order_item_id ORDER BY product_id, seller_id, price
    ) AS place
    FROM judged
)
SELECT coalesce(lost, if(place = 1, 'loaded', 'repeated_key')) AS outcome, count(*) AS line_count,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM ranked
GROUP BY ALL
