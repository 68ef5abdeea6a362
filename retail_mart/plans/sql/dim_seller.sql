SELECT seller_id, city, state
FROM stg_sellers
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY city, state) = 1
