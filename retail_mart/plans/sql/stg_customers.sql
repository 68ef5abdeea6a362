SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code_prefix,
       trim(lower(customer_city), ' ') AS city, trim(upper(customer_state), ' ') AS state
FROM raw_customers
WHERE customer_id IS NOT NULL
GROUP BY ALL
