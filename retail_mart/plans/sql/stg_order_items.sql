SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
       price + freight_value AS total_value, category_en AS category,
       city AS seller_city, state AS seller_state
FROM raw_order_items
JOIN stg_products USING (product_id)
JOIN stg_sellers USING (seller_id)
