SELECT customer_id, lat, lng
FROM dim_customer c
JOIN dim_geolocation g
    ON g.zip_code_prefix = repeat('0', 5 - length(c.zip_code_prefix)) || c.zip_code_prefix
