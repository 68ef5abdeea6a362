SELECT customer_id, city, state, zip_code_prefix
FROM stg_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY city, state, zip_code_prefix) = 1
