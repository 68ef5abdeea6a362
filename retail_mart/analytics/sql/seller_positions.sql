SELECT seller_id, lat, lng
FROM (
    SELECT seller_id, min(seller_zip_code_prefix) AS prefix
    FROM raw_sellers
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
)
JOIN dim_geolocation ON zip_code_prefix = repeat('0', 5 - length(prefix)) || prefix
