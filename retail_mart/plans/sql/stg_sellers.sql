SELECT seller_id, seller_zip_code_prefix AS zip_code_prefix,
       trim(lower(seller_city), ' ') AS city, trim(upper(seller_state), ' ') AS state
FROM raw_sellers
WHERE seller_id IS NOT NULL
GROUP BY ALL
