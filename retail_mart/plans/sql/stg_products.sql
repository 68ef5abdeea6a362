SELECT product_id, product_category_name AS category_pt,
       coalesce(product_category_name_english, product_category_name, 'unknown') AS category_en,
       product_weight_g AS weight_g, product_length_cm AS length_cm, product_height_cm AS height_cm,
       product_width_cm AS width_cm, product_photos_qty AS photos_qty
FROM raw_products
LEFT JOIN raw_category_translation USING (product_category_name)
WHERE product_id IS NOT NULL
GROUP BY ALL
