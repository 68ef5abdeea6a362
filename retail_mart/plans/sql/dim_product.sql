SELECT *
FROM stg_products
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY category_pt, category_en, weight_g, length_cm, height_cm, width_cm, photos_qty
) = 1
